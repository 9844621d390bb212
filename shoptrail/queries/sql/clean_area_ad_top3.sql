WITH ${shared/ad_clicks},
counts AS (
    SELECT click_date, area, adid, count(*) - count(was_stored) AS clicks, count(was_stored) AS removed_clicks
    FROM ad_clicks LEFT JOIN (${blacklist}) USING (userid) GROUP BY click_date, area, adid
)
SELECT click_date, area, row_number() OVER (PARTITION BY click_date, area ORDER BY clicks DESC, adid)::INT AS ranking,
       adid, clicks, removed_clicks
FROM counts WHERE clicks > 0 QUALIFY ranking <= 3
