WITH ${shared/visits},
judged AS (
    SELECT user_id IS NULL OR page_id IS NULL OR click_category_id IS NULL OR click_product_id IS NULL OR city_id IS NULL AS null_id,
           coalesce(session_id, '') = '' AS no_session,
           sec IS NULL AS bad_time,
           len(list_filter([order_category_ids, order_product_ids, pay_category_ids, pay_product_ids],
                           lambda ids: NOT regexp_full_match(ids, '[0-9]+(,[0-9]+)*'))) > 0 AS bad_list,
           coalesce(click_category_id <> -1, false)::INT + (order_category_ids IS NOT NULL)::INT
               + (pay_category_ids IS NOT NULL)::INT >= 2 AS mixed_kinds,
           user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_info) AS unknown_user,
           city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city_info) AS unknown_city,
           coalesce(click_product_id, -1) <> -1 AND click_product_id NOT IN (SELECT product_id FROM product_info) AS unknown_product
    FROM visits
),
verdicts AS (
    SELECT *, null_id OR no_session OR bad_time OR bad_list OR mixed_kinds OR unknown_user OR unknown_city OR unknown_product AS quarantined,
           NOT quarantined AS clean
    FROM judged
)
UNPIVOT (SELECT count(nullif(COLUMNS('.*'), false)) AS '\0' FROM verdicts) ON COLUMNS(*) INTO NAME rule_name VALUE row_count
