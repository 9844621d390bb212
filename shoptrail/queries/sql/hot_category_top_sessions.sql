-- The query adds a task id, which is new in every run.
SELECT * FROM (${hot_category_session_clicks})
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) <= 10
