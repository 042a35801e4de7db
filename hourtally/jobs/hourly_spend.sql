SELECT user_id, (ts_s - (((ts_s % 3600) + 3600) % 3600)) AS hour_s, SUM(spend) AS spend
FROM transactions
WHERE ts_s IS NOT NULL AND spend IS NOT NULL AND ts_s > 1749083400 AND ts_s < 1750422600
GROUP BY 1, 2
