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
), parsed AS (
  WITH l AS (
    SELECT line_id, file_id, batch_id, line_no, regexp_replace(line, '\r$', '') AS t FROM staged_lines
  ),
  f AS (
    SELECT *, list_transform(regexp_extract_all(',' || t, ',((?:[^,"]|"[^"]*"|"[^"]*$)*)', 1),
                             lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                       THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS fields
    FROM l
  ),
  h AS (SELECT file_id, t AS header, fields AS names FROM f WHERE line_no = 1),
  x AS (
    SELECT f.*, h.header, h.names,
      regexp_replace(f.fields[list_position(h.names, 'timestamp')], '^\s+|\s+$', '', 'g') AS ts_text,
      regexp_replace(f.fields[list_position(h.names, 'spend')], '^\s+|\s+$', '', 'g') AS spend_text,
      NULLIF(f.fields[list_position(h.names, 'user_id')], '') AS user_id
    FROM f LEFT JOIN h ON f.file_id = h.file_id
  ),
  y AS (
    SELECT *,
      CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT) END AS ts_s,
      CASE WHEN regexp_full_match(spend_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(spend_text AS DECIMAL(18,2)) END AS spend
    FROM x
  ),
  z AS (
    SELECT *,
      CASE WHEN header IS NULL THEN 'file has no header'
           WHEN len(fields) <> len(names) THEN 'wrong field count'
           WHEN ts_s IS NULL THEN 'bad timestamp'
           WHEN spend IS NULL THEN 'bad spend'
           WHEN user_id IS NULL THEN 'empty user_id' END AS why
    FROM y
  )
  SELECT line_id, file_id, batch_id, line_no, user_id, ts_s, spend,
    CASE WHEN line_no = 1 OR t = header THEN 'header'
         WHEN regexp_replace(t, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
         WHEN why IS NULL THEN 'kept' ELSE 'rejected' END AS kind,
    why AS reason
  FROM z
), cells AS (
  SELECT row_key, family, qualifier, value, cell_ts,
    CASE WHEN strpos(row_key, '#') > 0 THEN regexp_extract(row_key, '(?s)^(.*)#([^#]*)$', 1) END AS user_id,
    CASE WHEN strpos(row_key, '#') > 0 AND regexp_full_match(regexp_extract(row_key, '(?s)^(.*)#([^#]*)$', 2), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_extract(row_key, '(?s)^(.*)#([^#]*)$', 2) AS BIGINT) END AS ts_s,
    CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS spend
  FROM kv_cells
), resolved AS (
  WITH r AS (
    SELECT request_id, kind, user_id, epoch_us(requested_ts) // 1000000 AS now_s,
           COALESCE(NULLIF(regexp_replace(from_expr, '^\s+|\s+$', '', 'g'), ''), '-1h') AS f,
           COALESCE(NULLIF(regexp_replace(to_expr, '^\s+|\s+$', '', 'g'), ''), '0m') AS t
    FROM range_requests
  ),
  b AS (
    SELECT request_id, 'f' AS side, now_s, f AS x FROM r
    UNION ALL
    SELECT request_id, 't' AS side, now_s, t AS x FROM r
  ),
  g AS (
    SELECT request_id, side, now_s, x,
      regexp_full_match(x, '[+-]?([0-9]+w)?([0-9]+d)?([0-9]+h)?([0-9]+m)?([0-9]+s)?') AND regexp_matches(x, '[wdhms]$') AS is_dur,
      regexp_extract(x, '^([+-]?)', 1) AS sgn,
      regexp_extract(x, '([0-9]+)w', 1) AS gw, regexp_extract(x, '([0-9]+)d', 1) AS gd,
      regexp_extract(x, '([0-9]+)h', 1) AS gh, regexp_extract(x, '([0-9]+)m', 1) AS gm,
      regexp_extract(x, '([0-9]+)s', 1) AS gs,
      regexp_full_match(x, '([0-9]{4})-([0-9]{2})-([0-9]{2})([T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AS is_iso,
      regexp_extract(x, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS ymd,
      regexp_extract(x, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})', ['hh', 'mi', 'ss']) AS hms,
      regexp_extract(x, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) AS zone,
      regexp_full_match(x, '[+-]?[0-9]+') AS is_epoch
    FROM b
  ),
  v AS (
    SELECT request_id, side,
      CASE
        WHEN is_dur AND (gw = '' OR TRY_CAST(gw AS BIGINT) IS NOT NULL) AND (gd = '' OR TRY_CAST(gd AS BIGINT) IS NOT NULL)
             AND (gh = '' OR TRY_CAST(gh AS BIGINT) IS NOT NULL) AND (gm = '' OR TRY_CAST(gm AS BIGINT) IS NOT NULL)
             AND (gs = '' OR TRY_CAST(gs AS BIGINT) IS NOT NULL)
        THEN TRY_CAST(CAST(now_s AS HUGEINT) + (CASE WHEN sgn = '-' THEN -1 ELSE 1 END) * (
               COALESCE(TRY_CAST(NULLIF(gw, '') AS HUGEINT), 0) * 604800 + COALESCE(TRY_CAST(NULLIF(gd, '') AS HUGEINT), 0) * 86400
             + COALESCE(TRY_CAST(NULLIF(gh, '') AS HUGEINT), 0) * 3600 + COALESCE(TRY_CAST(NULLIF(gm, '') AS HUGEINT), 0) * 60
             + COALESCE(TRY_CAST(NULLIF(gs, '') AS HUGEINT), 0)) AS BIGINT)
      END AS dur_s,
      CASE
        WHEN is_iso AND TRY_CAST(ymd AS DATE) IS NOT NULL
             AND COALESCE(TRY_CAST(NULLIF(hms.hh, '') AS BIGINT), 0) < 24
             AND COALESCE(TRY_CAST(NULLIF(hms.mi, '') AS BIGINT), 0) < 60
             AND COALESCE(TRY_CAST(NULLIF(hms.ss, '') AS BIGINT), 0) < 60
             AND (zone IN ('', 'Z') OR (CAST(substr(zone, 5, 2) AS BIGINT) < 60
                  AND CAST(substr(zone, 2, 2) AS BIGINT) * 60 + CAST(substr(zone, 5, 2) AS BIGINT) <= 1080))
        THEN CAST(TRY_CAST(ymd AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400
             + COALESCE(TRY_CAST(NULLIF(hms.hh, '') AS BIGINT), 0) * 3600
             + COALESCE(TRY_CAST(NULLIF(hms.mi, '') AS BIGINT), 0) * 60
             + COALESCE(TRY_CAST(NULLIF(hms.ss, '') AS BIGINT), 0)
             - CASE WHEN zone IN ('', 'Z') THEN 0
                    ELSE (CASE WHEN substr(zone, 1, 1) = '-' THEN -1 ELSE 1 END)
                         * (CAST(substr(zone, 2, 2) AS BIGINT) * 3600 + CAST(substr(zone, 5, 2) AS BIGINT) * 60) END
      END AS iso_s,
      CASE WHEN is_epoch THEN TRY_CAST(x AS BIGINT) END AS epoch_s
    FROM g
  ),
  s AS (SELECT request_id, side, COALESCE(dur_s, iso_s, epoch_s) AS val FROM v)
  SELECT r.request_id, r.kind, r.user_id, sf.val AS from_s, st.val AS to_s
  FROM r JOIN s sf ON sf.request_id = r.request_id AND sf.side = 'f'
         JOIN s st ON st.request_id = r.request_id AND st.side = 't'
), records AS (
  SELECT 'queue' AS component, publish_ts AS t, message_id NOT IN (SELECT message_id FROM decoded) AS bad FROM spend_messages
  UNION ALL
  SELECT 'purchases', ingest_ts, ts_s IS NULL OR spend IS NULL FROM transactions
  UNION ALL
  SELECT 'store', cell_ts, user_id IS NULL OR ts_s IS NULL OR spend IS NULL OR qualifier <> 'dc' FROM cells
  UNION ALL
  SELECT 'requests', q.requested_ts, r.user_id IS NULL OR r.from_s IS NULL OR r.to_s IS NULL
  FROM range_requests q JOIN resolved r USING (request_id)
), found AS (
  SELECT b.batch_id, r.component, r.bad FROM batch_runs b JOIN records r
    ON epoch_us(r.t) >= b.from_s * 1000000 AND epoch_us(r.t) < b.to_s * 1000000
  UNION ALL
  SELECT batch_id, 'staging', kind = 'rejected' FROM parsed WHERE kind IN ('kept', 'rejected')
)
SELECT b.batch_id, c.component, COUNT(f.component) AS records, COUNT(CASE WHEN f.bad THEN 1 END) AS bad
FROM batch_runs b CROSS JOIN (VALUES ('queue'), ('staging'), ('purchases'), ('store'), ('requests')) c(component)
LEFT JOIN found f ON f.batch_id = b.batch_id AND f.component = c.component
WHERE b.kind = 'scheduled'
GROUP BY 1, 2
