WITH ${shared/ad_clicks},
judged AS (SELECT *, arrival_us > (ts_ms + 3600000) * 1000 AS late FROM ad_clicks)
SELECT click_date, adid, count(DISTINCT (ts_ms, area, city, userid)) FILTER (NOT late) AS unique_clicks,
       count(*) FILTER (NOT late) - unique_clicks AS resent_clicks, count(*) FILTER (late) AS late_clicks
FROM judged GROUP BY click_date, adid
