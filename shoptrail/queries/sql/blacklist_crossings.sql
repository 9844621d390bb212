WITH ${shared/ad_clicks},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY userid, click_date, adid ORDER BY arrival_us, partition_id, record_offset) AS on_ad,
           row_number() OVER (PARTITION BY userid ORDER BY arrival_us DESC, partition_id DESC, record_offset DESC) - 1 AS later_clicks
    FROM ad_clicks
)
SELECT userid, click_date, adid, partition_id, record_offset, later_clicks FROM numbered WHERE on_ad = 51
QUALIFY later_clicks = max(later_clicks) OVER (PARTITION BY userid)
