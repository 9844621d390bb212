WITH ${shared/ad_clicks}
SELECT partition_id, record_offset, userid, array_to_string(fields[1:5], ' ') AS line
FROM ad_clicks WHERE userid NOT IN (SELECT userid FROM stored_blacklist)
