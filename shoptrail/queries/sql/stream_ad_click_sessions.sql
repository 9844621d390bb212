WITH ${shared/ad_clicks},
paused AS (
    SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY userid ORDER BY ts_ms) > 300000, true) AS opens
    FROM ad_clicks WHERE arrival_us <= (ts_ms + 3600000) * 1000
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY userid ORDER BY ts_ms) AS run FROM paused)
SELECT userid, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS clicks, count(DISTINCT adid) AS ads
FROM numbered GROUP BY userid, run
