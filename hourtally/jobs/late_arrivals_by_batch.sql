SELECT b.batch_id, COUNT(t.ts_s) AS rows,
       COUNT(*) FILTER (WHERE t.ingest_ts > b.started_ts) AS late_rows,
       COALESCE(SUM(t.spend) FILTER (WHERE t.ingest_ts > b.started_ts), 0) AS late_spend,
       MAX((epoch_us(t.ingest_ts) - epoch_us(b.started_ts)) // 1000000) FILTER (WHERE t.ingest_ts > b.started_ts) AS max_delay_s
FROM batch_runs b LEFT JOIN transactions t ON t.ts_s >= b.from_s AND t.ts_s < b.to_s
WHERE b.kind = 'scheduled'
GROUP BY 1
