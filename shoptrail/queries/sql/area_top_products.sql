WITH by_city AS (
    SELECT area, click_product_id AS product_id, city_id, count(*) AS city_clicks
    FROM user_visit_action JOIN city_info USING (city_id) WHERE click_product_id <> -1 AND area IS NOT NULL GROUP BY ALL
),
by_area AS (
    SELECT area, product_id, sum(city_clicks)::BIGINT AS clicks, first(city_id ORDER BY city_clicks DESC, city_id) AS top_city_id,
           max(city_clicks) / sum(city_clicks) AS top_city_share
    FROM by_city GROUP BY ALL
)
SELECT area, row_number() OVER (PARTITION BY area ORDER BY clicks DESC, product_id)::INT AS ranking,
       product_id, product_name, clicks, top_city_id, top_city_share
FROM by_area LEFT JOIN product_info USING (product_id) QUALIFY ranking <= 3
