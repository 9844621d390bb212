SELECT action_date,
       row_number() OVER (PARTITION BY action_date ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT AS ranking,
       category_id, click_count, order_count, pay_count
FROM (${category_counts_incremental}) QUALIFY ranking <= 10
