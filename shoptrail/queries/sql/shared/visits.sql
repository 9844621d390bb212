visits AS (
    SELECT *,
           CASE WHEN click_category_id <> -1 THEN 'click'
                WHEN order_category_ids IS NOT NULL THEN 'order'
                WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind,
           CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN epoch(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'))::BIGINT END AS sec,
           CASE WHEN sec IS NOT NULL THEN action_time[1:10] END AS action_date
    FROM user_visit_action
)
