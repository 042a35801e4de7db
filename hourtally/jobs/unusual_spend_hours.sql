WITH h AS (
  SELECT user_id, (ts_s - (((ts_s % 3600) + 3600) % 3600)) AS hour_s, SUM(spend) AS spend
  FROM transactions WHERE ts_s IS NOT NULL AND spend IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT a.user_id, a.hour_s, a.spend, COUNT(*) AS active_hours, SUM(b.spend) AS earlier
  FROM h a JOIN h b ON b.user_id = a.user_id AND b.hour_s >= a.hour_s - 604800 AND b.hour_s < a.hour_s
  GROUP BY 1, 2, 3
)
SELECT user_id, hour_s, CAST(spend AS DECIMAL(28,2)) AS spend, active_hours, CAST(earlier AS DOUBLE) / active_hours AS usual
FROM w WHERE earlier > 0 AND spend * active_hours > 5 * earlier
