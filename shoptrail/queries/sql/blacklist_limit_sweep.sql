WITH peaks AS (SELECT userid, max(clicks) AS peak, sum(clicks) AS total FROM (${user_ad_daily_counts}) GROUP BY ALL)
SELECT click_limit, count(userid) AS users, coalesce(sum(total), 0)::BIGINT AS clicks,
       clicks / (SELECT sum(total) FROM peaks) AS click_share
FROM (SELECT unnest([5, 10, 20, 50, 99, 200]) AS click_limit) LEFT JOIN peaks ON peak > click_limit GROUP BY click_limit
