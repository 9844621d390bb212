WITH ${shared/ad_clicks}
SELECT click_date, userid, adid, count(*) AS clicks FROM ad_clicks GROUP BY ALL
