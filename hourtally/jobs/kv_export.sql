WITH u AS (SELECT user_id, ts_s, spend FROM transactions WHERE ts_s IS NOT NULL AND spend IS NOT NULL),
h AS (SELECT user_id, (ts_s - (((ts_s % 3600) + 3600) % 3600)) AS hour_s, SUM(spend) AS spend FROM u GROUP BY 1, 2),
s AS (SELECT user_id, SUM(spend) AS spend FROM u GROUP BY 1)
SELECT user_id || '#' || CAST(ts_s AS VARCHAR) AS row_key, 'dcflist' AS family, 'dc' AS qualifier, CAST(spend AS VARCHAR) AS value FROM u
UNION ALL
SELECT user_id || '#' || CAST(hour_s AS VARCHAR), 'dcfbhour', 'dc', CAST(spend AS VARCHAR) FROM h
UNION ALL
SELECT user_id || '#' || '1751155200', 'dcfsum', 'dc', CAST(spend AS VARCHAR) FROM s
