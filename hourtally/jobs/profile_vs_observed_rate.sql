WITH p AS (
  SELECT user_id, user_info.scale AS scale FROM user_profiles
  WHERE user_info.scale IS NOT NULL AND NOT isnan(user_info.scale) AND isfinite(user_info.scale) AND user_info.scale > 0
),
o AS (
  SELECT user_id, CAST(MAX(ts_s) - MIN(ts_s) AS DOUBLE) / (COUNT(*) - 1) AS observed_scale
  FROM transactions WHERE ts_s IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
)
SELECT p.user_id, p.scale AS profile_scale, o.observed_scale, o.observed_scale / p.scale AS ratio
FROM p JOIN o ON p.user_id = o.user_id
