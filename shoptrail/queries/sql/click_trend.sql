WITH ${shared/ad_clicks},
placed AS (SELECT (arrival_ms // 10000 + unnest(range(1, 7))) * 10 AS ends, ts_ms // 10000 * 10 AS starts FROM ad_clicks)
SELECT strftime(make_timestamp(ends * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       strftime(make_timestamp(starts * 1000000), '%Y-%m-%d %H:%M:%S') AS bucket,
       count(*) AS clicks, row_number() OVER (PARTITION BY ends ORDER BY starts DESC)::INT AS recency
FROM placed GROUP BY ends, starts
