SELECT 'timestamp,user_id,spend' AS line
UNION ALL
SELECT CAST(ts_s AS VARCHAR) || ',' || CASE WHEN regexp_matches(user_id, '[,"\r\n]') THEN '"' || replace(user_id, '"', '""') || '"' ELSE user_id END || ',' || CAST(spend AS VARCHAR)
FROM transactions WHERE ts_s IS NOT NULL AND spend IS NOT NULL AND ts_s > 1749083400 AND ts_s < 1750422600
