WITH ${shared/category_actions},
${shared/tasks},
counts AS (
    SELECT task_id, category_id, count(*) FILTER (kind = 'click') AS click_count,
           count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
    FROM tasks JOIN category_actions
    ON (start_date IS NULL OR action_time >= start_date) AND (end_date IS NULL OR action_time <= end_date)
    GROUP BY ALL
)
SELECT task_id,
       row_number() OVER (PARTITION BY task_id ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT AS ranking,
       category_id, click_count, order_count, pay_count
FROM counts QUALIFY ranking <= 10
