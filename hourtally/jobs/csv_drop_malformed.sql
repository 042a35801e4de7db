WITH parsed AS (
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
)
SELECT line_id, file_id, batch_id, user_id, ts_s, spend FROM parsed WHERE kind = 'kept'
