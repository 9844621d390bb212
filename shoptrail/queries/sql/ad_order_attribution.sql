WITH ${shared/ad_clicks},
${shared/visits},
orders AS (SELECT user_id::VARCHAR AS userid, sec * 1000 AS order_ms FROM visits WHERE kind = 'order' AND sec IS NOT NULL),
moments AS (SELECT userid, ts_ms, min(adid) AS adid FROM ad_clicks GROUP BY ALL)
SELECT adid, count(*) AS orders, count(DISTINCT o.userid) AS buyers
FROM orders o ASOF JOIN moments m ON m.userid = o.userid AND o.order_ms >= m.ts_ms WHERE order_ms - ts_ms <= 86400000 GROUP BY adid
