WITH ${shared/ad_clicks}
SELECT partition_id, record_offset, ts_ms, click_date, area, city, userid, adid, reject_reason
FROM ad_records LEFT JOIN ad_clicks USING (partition_id, record_offset)
