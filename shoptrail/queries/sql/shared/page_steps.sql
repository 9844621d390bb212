page_steps AS (
    SELECT session_id, page_id, row_number() OVER path AS step_no, lead(page_id) OVER path AS next_page_id
    FROM user_visit_action WHERE session_id IS NOT NULL AND page_id IS NOT NULL AND action_time IS NOT NULL
    WINDOW path AS (PARTITION BY session_id ORDER BY action_time, page_id)
)
