SELECT partition_id, coalesce(click_date, 'rejected') AS folder, count(*) AS records,
       min(record_offset) AS min_offset, max(record_offset) AS max_offset
FROM (${parse_ad_clicks}) GROUP BY ALL
