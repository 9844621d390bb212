WITH ${shared/ad_clicks},
leaders AS (
    SELECT click_date, area, adid, count(*) AS clicks FROM ad_clicks GROUP BY click_date, area, adid
    QUALIFY row_number() OVER (PARTITION BY click_date, area ORDER BY count(*) DESC, adid) <= 3
)
SELECT 'top3_ads_per_day:' || click_date AS hash_key, area AS hash_field,
       '{' || string_agg(to_json(adid)::VARCHAR || ':' || clicks, ',' ORDER BY clicks DESC, adid) || '}' AS hash_value
FROM leaders GROUP BY click_date, area
