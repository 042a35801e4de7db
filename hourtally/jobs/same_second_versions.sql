SELECT user_id, ts_s, COUNT(*) AS rows, COUNT(DISTINCT spend) AS distinct_amounts, COALESCE(SUM(spend), 0) AS spend
FROM transactions WHERE ts_s IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) > 1
