WITH ${shared/tasks},
wanted AS (
    SELECT DISTINCT task_id, items[place] AS page, items[place + 1] AS next_page
    FROM (SELECT task_id, string_split(flow, ',') AS items, generate_subscripts(string_split(flow, ','), 1) AS place FROM tasks)
),
covered AS (
    SELECT task_id, session_id, page_id, action_time FROM tasks JOIN user_visit_action
    ON (start_date IS NULL OR action_time >= start_date) AND (end_date IS NULL OR action_time <= end_date)
),
steps AS (
    SELECT task_id, page_id::VARCHAR AS page,
           (lead(page_id) OVER (PARTITION BY task_id, session_id ORDER BY action_time, page_id))::VARCHAR AS next_page
    FROM covered WHERE session_id IS NOT NULL AND page_id IS NOT NULL AND action_time IS NOT NULL
),
views AS (SELECT task_id, page_id::VARCHAR AS page, count(*) AS page_visits FROM covered GROUP BY ALL)
SELECT task_id, page || '-' || next_page AS page_flow, count(*) AS transitions, page_visits, count(*) / page_visits AS rate
FROM steps JOIN wanted USING (task_id, page, next_page) JOIN views USING (task_id, page)
GROUP BY task_id, page, next_page, page_visits
