WITH ${shared/ad_clicks},
placed AS (SELECT (ts_ms // 10000 + unnest(range(1, 7))) * 10 AS ends, area FROM ad_clicks WHERE arrival_us <= (ts_ms + 60000) * 1000)
SELECT strftime(make_timestamp(ends * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end, area, count(*) AS clicks FROM placed GROUP BY ALL
