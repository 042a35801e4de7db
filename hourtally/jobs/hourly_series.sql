WITH rollup AS (
  SELECT user_id, (ts_s - (((ts_s % 3600) + 3600) % 3600)) AS hour_s, SUM(spend) AS spend
  FROM transactions WHERE ts_s IS NOT NULL AND spend IS NOT NULL GROUP BY 1, 2
)
SELECT hour_s, spend FROM rollup WHERE user_id = 'u5' AND hour_s >= 1749083400 AND hour_s < 1750422600
