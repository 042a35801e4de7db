WITH cells AS (
  SELECT row_key, family, qualifier, value, cell_ts,
    CASE WHEN strpos(row_key, '#') > 0 THEN regexp_extract(row_key, '(?s)^(.*)#([^#]*)$', 1) END AS user_id,
    CASE WHEN strpos(row_key, '#') > 0 AND regexp_full_match(regexp_extract(row_key, '(?s)^(.*)#([^#]*)$', 2), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_extract(row_key, '(?s)^(.*)#([^#]*)$', 2) AS BIGINT) END AS ts_s,
    CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS spend
  FROM kv_cells
)
SELECT row_key, family, cell_ts, user_id, ts_s, spend FROM cells WHERE qualifier = 'dc'
