WITH ${shared/ad_clicks},
bursts AS (
    SELECT userid, ts_ms, count(*) OVER (PARTITION BY userid ORDER BY ts_ms RANGE BETWEEN 59999 PRECEDING AND CURRENT ROW) AS burst
    FROM ad_clicks
)
SELECT userid, max(burst) AS peak_clicks, first(ts_ms ORDER BY burst DESC, ts_ms) AS peak_ms, count(*) AS total_clicks
FROM bursts GROUP BY userid HAVING max(burst) >= 10
