SELECT userid, userid IN (SELECT userid FROM stored_blacklist) AS was_stored
FROM (SELECT userid FROM stored_blacklist UNION SELECT userid FROM (${user_ad_daily_counts}) WHERE clicks > 50)
