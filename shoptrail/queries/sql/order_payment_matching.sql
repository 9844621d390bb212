WITH ${shared/visits},
waits AS (
    SELECT action_date AS order_date,
           (SELECT min(p.sec) - o.sec FROM visits p
            WHERE p.session_id = o.session_id AND p.pay_product_ids = o.order_product_ids AND p.sec BETWEEN o.sec AND o.sec + 1800) AS wait
    FROM visits o WHERE session_id IS NOT NULL AND sec IS NOT NULL AND order_product_ids IS NOT NULL
)
SELECT order_date, count(*) AS orders, count(wait) AS paid_orders, avg(wait) AS avg_wait_seconds FROM waits GROUP BY ALL
