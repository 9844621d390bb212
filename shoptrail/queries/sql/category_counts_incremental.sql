WITH ${shared/category_actions}
SELECT action_date, category_id, count(*) FILTER (kind = 'click') AS click_count,
       count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count,
       CASE count(*) FILTER (date >= '2024-01-22') WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS merge_action
FROM category_actions WHERE sec IS NOT NULL GROUP BY action_date, category_id
