WITH decoded AS (
  WITH m AS (
    SELECT message_id, topic, publish_ts, regexp_replace(payload, '^\s+|\s+$', '', 'g') AS t FROM spend_messages
  ),
  j AS (SELECT *, CASE WHEN t <> '' AND json_valid(t) THEN t END AS j FROM m)
  SELECT message_id, topic, publish_ts,
         json_extract_string(j, '$.user_id') AS user_id,
         TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT) AS ts_s,
         TRY_CAST(CAST(json_extract(j, '$.spend') AS VARCHAR) AS DECIMAL(18,2)) AS spend
  FROM j
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT) IS NOT NULL
    AND json_type(j, '$.user_id') = 'VARCHAR'
    AND json_type(j, '$.spend') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND TRY_CAST(CAST(json_extract(j, '$.spend') AS VARCHAR) AS DECIMAL(18,2)) IS NOT NULL
), queued AS (
  SELECT m.topic, m.message_id, m.publish_ts,
         (SELECT b.batch_id FROM batch_runs b WHERE b.kind = 'scheduled' AND b.started_ts >= m.publish_ts
          ORDER BY b.started_ts, b.batch_id LIMIT 1) AS batch_id
  FROM spend_messages m
), placed AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY topic, batch_id ORDER BY publish_ts, message_id) AS place FROM queued
)
SELECT p.topic, p.batch_id, COUNT(*) AS published, COUNT(CASE WHEN place > 20 THEN 1 END) AS dropped,
       CAST(COALESCE(SUM(CASE WHEN place > 20 THEN d.spend END), 0) AS DECIMAL(28,2)) AS lost_spend
FROM placed p LEFT JOIN decoded d ON d.message_id = p.message_id
GROUP BY 1, 2
