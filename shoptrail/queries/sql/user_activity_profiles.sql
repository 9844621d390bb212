WITH ${shared/visits}, ${shared/ad_clicks},
timed AS (FROM visits WHERE sec IS NOT NULL),
activity AS (
    SELECT user_id, max(action_time) AS last_seen, count(DISTINCT session_id) AS sessions,
           count(*) FILTER (kind = 'click') AS clicks, count(*) FILTER (kind = 'order') AS orders,
           count(*) FILTER (kind = 'pay') AS payments
    FROM timed GROUP BY user_id
),
favourites AS (
    SELECT user_id, click_category_id AS top_category_id FROM timed WHERE kind = 'click' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1
),
homes AS (
    SELECT user_id, city_id AS home_city_id FROM timed WHERE city_id IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, city_id) = 1
)
SELECT user_id, age, professional, gender, last_seen, coalesce(sessions, 0) AS sessions, coalesce(clicks, 0) AS clicks,
       coalesce(orders, 0) AS orders, coalesce(payments, 0) AS payments, top_category_id, home_city_id,
       area AS home_area, (SELECT count(*) FROM ad_clicks WHERE userid = user_id::VARCHAR) AS ad_clicks,
       EXISTS (FROM stored_blacklist WHERE userid = user_id::VARCHAR) AS blacklisted
FROM user_info LEFT JOIN activity USING (user_id) LEFT JOIN favourites USING (user_id) LEFT JOIN homes USING (user_id)
     LEFT JOIN city_info ON city_id = home_city_id
