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
)
SELECT message_id, user_id, ts_s, spend FROM decoded WHERE topic = 'spend-events'
