WITH ${shared/ad_clicks}
SELECT CASE WHEN city IS NOT NULL THEN 'city' WHEN area IS NOT NULL THEN 'area' WHEN click_date IS NOT NULL THEN 'day'
            WHEN adid IS NOT NULL THEN 'ad' ELSE 'all' END AS grain,
       click_date, area, city, adid, count(*) AS clicks, count(DISTINCT userid) AS users
FROM ad_clicks GROUP BY ROLLUP (adid, click_date, area, city) HAVING count(*) > 0
