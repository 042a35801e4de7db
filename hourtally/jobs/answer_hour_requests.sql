WITH resolved AS (
  WITH r AS (
    SELECT request_id, kind, user_id, epoch_us(requested_ts) // 1000000 AS now_s,
           COALESCE(NULLIF(regexp_replace(from_expr, '^\s+|\s+$', '', 'g'), ''), '-1h') AS f,
           COALESCE(NULLIF(regexp_replace(to_expr, '^\s+|\s+$', '', 'g'), ''), '0m') AS t
    FROM range_requests
  ),
  b AS (
    SELECT request_id, 'f' AS side, now_s, f AS x FROM r
    UNION ALL
    SELECT request_id, 't' AS side, now_s, t AS x FROM r
  ),
  g AS (
    SELECT request_id, side, now_s, x,
      regexp_full_match(x, '[+-]?([0-9]+w)?([0-9]+d)?([0-9]+h)?([0-9]+m)?([0-9]+s)?') AND regexp_matches(x, '[wdhms]$') AS is_dur,
      regexp_extract(x, '^([+-]?)', 1) AS sgn,
      regexp_extract(x, '([0-9]+)w', 1) AS gw, regexp_extract(x, '([0-9]+)d', 1) AS gd,
      regexp_extract(x, '([0-9]+)h', 1) AS gh, regexp_extract(x, '([0-9]+)m', 1) AS gm,
      regexp_extract(x, '([0-9]+)s', 1) AS gs,
      regexp_full_match(x, '([0-9]{4})-([0-9]{2})-([0-9]{2})([T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AS is_iso,
      regexp_extract(x, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS ymd,
      regexp_extract(x, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})', ['hh', 'mi', 'ss']) AS hms,
      regexp_extract(x, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) AS zone,
      regexp_full_match(x, '[+-]?[0-9]+') AS is_epoch
    FROM b
  ),
  v AS (
    SELECT request_id, side,
      CASE
        WHEN is_dur AND (gw = '' OR TRY_CAST(gw AS BIGINT) IS NOT NULL) AND (gd = '' OR TRY_CAST(gd AS BIGINT) IS NOT NULL)
             AND (gh = '' OR TRY_CAST(gh AS BIGINT) IS NOT NULL) AND (gm = '' OR TRY_CAST(gm AS BIGINT) IS NOT NULL)
             AND (gs = '' OR TRY_CAST(gs AS BIGINT) IS NOT NULL)
        THEN TRY_CAST(CAST(now_s AS HUGEINT) + (CASE WHEN sgn = '-' THEN -1 ELSE 1 END) * (
               COALESCE(TRY_CAST(NULLIF(gw, '') AS HUGEINT), 0) * 604800 + COALESCE(TRY_CAST(NULLIF(gd, '') AS HUGEINT), 0) * 86400
             + COALESCE(TRY_CAST(NULLIF(gh, '') AS HUGEINT), 0) * 3600 + COALESCE(TRY_CAST(NULLIF(gm, '') AS HUGEINT), 0) * 60
             + COALESCE(TRY_CAST(NULLIF(gs, '') AS HUGEINT), 0)) AS BIGINT)
      END AS dur_s,
      CASE
        WHEN is_iso AND TRY_CAST(ymd AS DATE) IS NOT NULL
             AND COALESCE(TRY_CAST(NULLIF(hms.hh, '') AS BIGINT), 0) < 24
             AND COALESCE(TRY_CAST(NULLIF(hms.mi, '') AS BIGINT), 0) < 60
             AND COALESCE(TRY_CAST(NULLIF(hms.ss, '') AS BIGINT), 0) < 60
             AND (zone IN ('', 'Z') OR (CAST(substr(zone, 5, 2) AS BIGINT) < 60
                  AND CAST(substr(zone, 2, 2) AS BIGINT) * 60 + CAST(substr(zone, 5, 2) AS BIGINT) <= 1080))
        THEN CAST(TRY_CAST(ymd AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400
             + COALESCE(TRY_CAST(NULLIF(hms.hh, '') AS BIGINT), 0) * 3600
             + COALESCE(TRY_CAST(NULLIF(hms.mi, '') AS BIGINT), 0) * 60
             + COALESCE(TRY_CAST(NULLIF(hms.ss, '') AS BIGINT), 0)
             - CASE WHEN zone IN ('', 'Z') THEN 0
                    ELSE (CASE WHEN substr(zone, 1, 1) = '-' THEN -1 ELSE 1 END)
                         * (CAST(substr(zone, 2, 2) AS BIGINT) * 3600 + CAST(substr(zone, 5, 2) AS BIGINT) * 60) END
      END AS iso_s,
      CASE WHEN is_epoch THEN TRY_CAST(x AS BIGINT) END AS epoch_s
    FROM g
  ),
  s AS (SELECT request_id, side, COALESCE(dur_s, iso_s, epoch_s) AS val FROM v)
  SELECT r.request_id, r.kind, r.user_id, sf.val AS from_s, st.val AS to_s
  FROM r JOIN s sf ON sf.request_id = r.request_id AND sf.side = 'f'
         JOIN s st ON st.request_id = r.request_id AND st.side = 't'
), rollup AS (
  SELECT user_id, (ts_s - (((ts_s % 3600) + 3600) % 3600)) AS hour_s, SUM(spend) AS spend
  FROM transactions WHERE ts_s IS NOT NULL AND spend IS NOT NULL GROUP BY 1, 2
)
SELECT q.request_id, h.hour_s, h.spend
FROM resolved q JOIN rollup h ON h.user_id = q.user_id AND h.hour_s >= q.from_s AND h.hour_s < q.to_s
WHERE q.kind = 'hour'
