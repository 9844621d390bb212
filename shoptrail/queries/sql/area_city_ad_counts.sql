WITH ${shared/ad_clicks}
SELECT click_date, area, city, adid, count(*) AS clicks FROM ad_clicks GROUP BY ALL
