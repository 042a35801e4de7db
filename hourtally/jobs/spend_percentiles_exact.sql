SELECT user_id, CAST(0.5 AS DOUBLE) AS p, quantile_cont(CAST(spend AS DOUBLE), 0.5) AS value
FROM transactions WHERE spend IS NOT NULL GROUP BY user_id
UNION ALL
SELECT user_id, CAST(0.9 AS DOUBLE) AS p, quantile_cont(CAST(spend AS DOUBLE), 0.9) AS value
FROM transactions WHERE spend IS NOT NULL GROUP BY user_id
UNION ALL
SELECT user_id, CAST(0.99 AS DOUBLE) AS p, quantile_cont(CAST(spend AS DOUBLE), 0.99) AS value
FROM transactions WHERE spend IS NOT NULL GROUP BY user_id
