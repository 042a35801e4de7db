WITH bounds AS (
  SELECT from_s AS boundary_s FROM batch_runs WHERE kind = 'scheduled'
  UNION SELECT to_s FROM batch_runs WHERE kind = 'scheduled'
)
SELECT b.boundary_s, COUNT(t.ts_s) AS rows, COALESCE(SUM(t.spend), 0) AS spend
FROM bounds b LEFT JOIN transactions t ON t.ts_s = b.boundary_s
GROUP BY 1
