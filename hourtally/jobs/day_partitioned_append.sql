WITH t AS (
  SELECT user_id, ts_s, spend, ingest_ts, source,
         CASE WHEN ts_s IS NOT NULL THEN DATE '1970-01-01' + CAST(floor(ts_s / 86400) AS INTEGER) END AS day
  FROM transactions
)
SELECT * FROM t UNION ALL SELECT * FROM t
