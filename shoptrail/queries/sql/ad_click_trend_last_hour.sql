WITH ${shared/ad_clicks},
chart AS (SELECT newest - unnest(range(360)) AS slot FROM (SELECT epoch_us(max(arrived_at)) // 10000000 AS newest FROM ad_click_feed))
SELECT strftime(make_timestamp(slot * 10000000), '%Y-%m-%d %H:%M:%S') AS bucket,
       count(*) FILTER (ts_ms // 10000 = slot) AS clicks, count(ts_ms) AS minute_clicks
FROM chart LEFT JOIN ad_clicks ON ts_ms // 10000 BETWEEN slot - 5 AND slot WHERE slot IS NOT NULL GROUP BY slot
