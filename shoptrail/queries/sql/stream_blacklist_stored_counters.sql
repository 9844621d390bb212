WITH offenders AS (
    SELECT userid FROM (${user_ad_daily_counts})
    LEFT JOIN counter_store ON hash_key = 'date:user:ad:clickcount' AND hash_field = concat_ws('_', click_date, userid, adid)
    WHERE clicks + coalesce(amount, 0) >= 100
)
SELECT userid, userid IN (SELECT userid FROM stored_blacklist) AS was_stored
FROM (SELECT userid FROM stored_blacklist UNION SELECT userid FROM offenders)
