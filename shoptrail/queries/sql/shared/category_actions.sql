${shared/visits},
category_actions AS (
    SELECT *, unnest(CASE WHEN kind = 'click' THEN [click_category_id::VARCHAR]
                          WHEN regexp_full_match(ids, ',+') THEN []
                          ELSE string_split(rtrim(ids, ','), ',') END) AS category_id
    FROM (SELECT *, coalesce(order_category_ids, pay_category_ids) AS ids FROM visits WHERE kind IS NOT NULL)
)
