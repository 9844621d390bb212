WITH totals AS (
    SELECT professional, CASE WHEN age BETWEEN 1 AND 119 THEN age // 10 * 10 END AS age_band, click_category_id AS category_id,
           count(*) AS clicks, count(DISTINCT user_id) AS users
    FROM user_visit_action JOIN user_info USING (user_id) WHERE click_category_id <> -1 GROUP BY ALL
)
SELECT professional, age_band, row_number() OVER (PARTITION BY professional, age_band ORDER BY clicks DESC, category_id)::INT AS ranking,
       category_id, clicks, users
FROM totals QUALIFY ranking <= 3
