ad_records AS (
    SELECT *,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN len(fields) < 5 THEN 'too_few_fields'
                WHEN NOT regexp_full_match(fields[1], '[0-9]{1,13}') THEN 'bad_time' END AS reject_reason
    FROM (SELECT *, string_split(rtrim(value, ' '), ' ') AS fields FROM ad_click_feed)
),
ad_clicks AS (
    SELECT partition_id, record_offset, fields, epoch_us(arrived_at) AS arrival_us, epoch_us(arrived_at) // 1000 AS arrival_ms,
           try_cast(fields[1] AS BIGINT) AS ts_ms, strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d') AS click_date,
           fields[2] AS area, fields[3] AS city, fields[4] AS userid, fields[5] AS adid
    FROM ad_records WHERE reject_reason IS NULL
)
