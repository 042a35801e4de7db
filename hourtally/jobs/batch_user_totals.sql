SELECT b.batch_id, t.user_id, b.to_s AS ts_s, SUM(t.spend) AS spend
FROM batch_runs b JOIN transactions t ON t.ts_s > b.from_s AND t.ts_s < b.to_s
WHERE b.kind = 'scheduled' AND t.spend IS NOT NULL
GROUP BY 1, 2, 3
