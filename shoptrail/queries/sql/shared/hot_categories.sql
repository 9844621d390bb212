${shared/category_actions},
category_counts AS (
    SELECT category_id, count(*) FILTER (kind = 'click') AS click_count,
           count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
    FROM category_actions GROUP BY ALL
),
hot AS (SELECT * FROM category_counts ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10),
hot_clicks AS (SELECT * FROM category_actions WHERE kind = 'click' AND category_id IN (SELECT category_id FROM hot))
