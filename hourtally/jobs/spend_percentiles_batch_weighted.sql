WITH per AS (
  SELECT t.user_id, b.batch_id, COUNT(*) AS c, quantile_cont(CAST(t.spend AS DOUBLE), 0.5) AS m
  FROM batch_runs b JOIN transactions t ON t.ts_s >= b.from_s AND t.ts_s < b.to_s
  WHERE b.kind = 'scheduled' AND t.spend IS NOT NULL
  GROUP BY 1, 2
)
SELECT user_id, SUM(c * m) / SUM(c) AS estimate FROM per GROUP BY 1
