WITH bought AS (
  SELECT h, spend, ts_s, epoch_us(ingest_ts) AS arrived_us,
         ts_s - ((ts_s % (h * 3600)) + h * 3600) % (h * 3600) + h * 3600 + 600 AS run_s
  FROM transactions, (SELECT unnest([1, 2, 5, 10, 24]) AS h)
  WHERE ts_s IS NOT NULL AND spend IS NOT NULL
), judged AS (SELECT *, arrived_us <= run_s * 1000000 AS stored FROM bought)
SELECT l.h AS length_hours, COUNT(DISTINCT run_s) AS runs, COUNT(CASE WHEN stored THEN 1 END) AS stored,
       COUNT(CASE WHEN NOT stored THEN 1 END) AS missed,
       CAST(COALESCE(SUM(CASE WHEN NOT stored THEN spend END), 0) AS DECIMAL(28,2)) AS missed_spend,
       AVG(CASE WHEN stored THEN run_s - ts_s END) AS mean_delay_s
FROM (SELECT unnest([1, 2, 5, 10, 24]) AS h) l LEFT JOIN judged j ON j.h = l.h
GROUP BY 1
