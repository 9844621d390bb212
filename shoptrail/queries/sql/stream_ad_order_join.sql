WITH ${shared/ad_clicks},
${shared/visits},
orders AS (SELECT user_id::VARCHAR AS userid, sec * 1000 AS order_ms FROM visits WHERE kind = 'order' AND sec IS NOT NULL)
SELECT adid, count(*) AS clicks, count(*) FILTER (order_ms - ts_ms <= 1800000) AS converted_clicks
FROM ad_clicks c ASOF LEFT JOIN orders o ON o.userid = c.userid AND c.ts_ms <= o.order_ms GROUP BY adid
