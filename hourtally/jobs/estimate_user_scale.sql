SELECT user_id, COUNT(*) AS purchases, CAST(MAX(ts_s) - MIN(ts_s) AS DOUBLE) / (COUNT(*) - 1) AS observed_scale
FROM transactions WHERE ts_s IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
