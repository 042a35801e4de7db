WITH rows AS (
  SELECT t.user_id, (t.ts_s - (((t.ts_s % 3600) + 3600) % 3600)) AS hour_s, t.spend, t.ingest_ts <= b.started_ts AS on_time
  FROM batch_runs b JOIN transactions t ON t.ts_s >= b.from_s AND t.ts_s < b.to_s
  WHERE b.kind = 'scheduled' AND t.spend IS NOT NULL
)
SELECT user_id, hour_s, COALESCE(SUM(spend) FILTER (WHERE on_time), 0) AS on_time, SUM(spend) AS final
FROM rows GROUP BY 1, 2
HAVING COALESCE(SUM(spend) FILTER (WHERE on_time), 0) <> SUM(spend)
