${shared/visits},
dwells AS (
    SELECT session_id, row_number() OVER path AS step_no, page_id, action_time,
           lead(page_id) OVER path AS next_page_id, (lead(sec) OVER path - sec) * 1000 AS dwell_ms
    FROM visits WHERE session_id IS NOT NULL AND page_id IS NOT NULL AND sec IS NOT NULL
    WINDOW path AS (PARTITION BY session_id ORDER BY sec, page_id)
)
