WITH cells AS (
  SELECT row_key, family, qualifier, value, cell_ts,
    CASE WHEN strpos(row_key, '#') > 0 THEN regexp_extract(row_key, '(?s)^(.*)#([^#]*)$', 1) END AS user_id,
    CASE WHEN strpos(row_key, '#') > 0 AND regexp_full_match(regexp_extract(row_key, '(?s)^(.*)#([^#]*)$', 2), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_extract(row_key, '(?s)^(.*)#([^#]*)$', 2) AS BIGINT) END AS ts_s,
    CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS spend
  FROM kv_cells
),
ok AS (
  SELECT user_id, CASE WHEN family = 'dcflist' THEN (ts_s - (((ts_s % 3600) + 3600) % 3600)) ELSE ts_s END AS hour_s, family, spend
  FROM cells WHERE qualifier = 'dc' AND family IN ('dcflist', 'dcfbhour')
    AND user_id IS NOT NULL AND ts_s IS NOT NULL AND spend IS NOT NULL
)
SELECT user_id, hour_s,
       COALESCE(SUM(spend) FILTER (WHERE family = 'dcflist'), 0) AS list_total,
       COALESCE(SUM(spend) FILTER (WHERE family = 'dcfbhour'), 0) AS hour_total
FROM ok GROUP BY 1, 2
HAVING COALESCE(SUM(spend) FILTER (WHERE family = 'dcflist'), 0) <> COALESCE(SUM(spend) FILTER (WHERE family = 'dcfbhour'), 0)
