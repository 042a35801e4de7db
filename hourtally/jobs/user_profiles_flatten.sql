SELECT user_id, user_info.scale AS scale,
       COALESCE(user_info.scale IS NOT NULL AND NOT isnan(user_info.scale) AND isfinite(user_info.scale)
                AND user_info.scale > 0, false) AS usable
FROM user_profiles
