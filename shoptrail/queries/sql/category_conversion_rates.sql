WITH ${shared/hot_categories}
SELECT *, order_count / nullif(click_count, 0) AS order_rate, pay_count / nullif(order_count, 0) AS pay_rate
FROM category_counts
