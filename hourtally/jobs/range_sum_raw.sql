SELECT CAST(1749083400 AS BIGINT) AS from_s, CAST(1750422600 AS BIGINT) AS to_s, COALESCE(SUM(spend), 0) AS total
FROM transactions WHERE user_id = 'u5' AND ts_s >= 1749083400 AND ts_s < 1750422600
