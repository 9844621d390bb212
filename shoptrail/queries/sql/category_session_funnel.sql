WITH ${shared/category_actions},
actions AS (SELECT session_id, category_id, kind, sec FROM category_actions WHERE session_id IS NOT NULL AND sec IS NOT NULL),
clicked AS (SELECT session_id, category_id, min(sec) AS since FROM actions WHERE kind = 'click' GROUP BY ALL),
ordered AS (
    SELECT session_id, category_id, min(sec) AS since FROM clicked JOIN actions USING (session_id, category_id)
    WHERE kind = 'order' AND sec >= clicked.since GROUP BY ALL
),
paid AS (
    SELECT session_id, category_id, min(sec) AS since FROM ordered JOIN actions USING (session_id, category_id)
    WHERE kind = 'pay' AND sec >= ordered.since GROUP BY ALL
)
SELECT category_id, count(*) AS click_sessions, count(ordered.since) AS order_sessions, count(paid.since) AS pay_sessions
FROM clicked LEFT JOIN ordered USING (session_id, category_id) LEFT JOIN paid USING (session_id, category_id) GROUP BY ALL
