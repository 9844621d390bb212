WITH RECURSIVE ${shared/visits},
reached AS (
    SELECT session_id, 1 AS step_no, min(sec) AS sec FROM visits
    WHERE page_id = 1 AND session_id IS NOT NULL AND sec IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT r.session_id, r.step_no + 1, min(v.sec) FROM reached r JOIN visits v
    ON v.session_id = r.session_id AND v.page_id = r.step_no + 1 AND v.sec >= r.sec WHERE r.step_no < 7 GROUP BY ALL
)
SELECT step_no::INT AS step_no, step_no::BIGINT AS page_id, count(session_id) AS sessions,
       count(session_id) / nullif(lag(count(session_id)) OVER (ORDER BY step_no), 0) AS rate
FROM range(1, 8) steps(step_no) LEFT JOIN reached USING (step_no) GROUP BY step_no
