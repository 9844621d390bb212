WITH ${shared/ad_clicks},
running AS (
    SELECT *, arrival_ms // 5000 AS interval_no, count(*) OVER (PARTITION BY click_date, userid, adid ORDER BY arrival_ms // 5000) AS so_far
    FROM ad_clicks WHERE userid NOT IN (SELECT userid FROM stored_blacklist)
),
blocked AS (SELECT userid, min(interval_no) AS last_interval FROM running WHERE so_far > 50 GROUP BY ALL)
SELECT click_date, userid, adid, count(*) AS clicks FROM running LEFT JOIN blocked USING (userid)
WHERE last_interval IS NULL OR interval_no <= last_interval GROUP BY ALL
