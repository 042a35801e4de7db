WITH u AS (SELECT user_id, ts_s, spend FROM transactions WHERE ts_s IS NOT NULL AND spend IS NOT NULL)
SELECT 'list' AS dataset, user_id, ts_s, CAST(spend AS DECIMAL(28,2)) AS spend FROM u
UNION ALL
SELECT 'hour', user_id, (ts_s - (((ts_s % 3600) + 3600) % 3600)), SUM(spend) FROM u GROUP BY 2, 3
UNION ALL
SELECT 'sum', user_id, CAST(1751155200 AS BIGINT), SUM(spend) FROM u GROUP BY 2
