WITH items AS (
    SELECT 'click' AS kind, click_product_id::VARCHAR AS item FROM user_visit_action WHERE click_product_id <> -1
    UNION ALL SELECT 'order', unnest(string_split(order_product_ids, ',')) FROM user_visit_action
    UNION ALL SELECT 'pay', unnest(string_split(pay_product_ids, ',')) FROM user_visit_action
)
SELECT product_id, product_name, extend_info, count(*) FILTER (kind = 'click') AS click_count,
       count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
FROM product_info LEFT JOIN items ON item = product_id::VARCHAR GROUP BY ALL
