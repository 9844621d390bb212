SELECT hash_field, sum(amount)::BIGINT AS amount FROM (
    SELECT hash_field, amount FROM counter_store WHERE hash_key = 'date:area:city:ads'
    UNION ALL
    SELECT concat_ws('_', click_date, area, city, adid), clicks FROM (${area_city_ad_counts})
) GROUP BY hash_field
