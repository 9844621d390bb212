SELECT partition_id, record_offset, value FROM ad_click_feed
