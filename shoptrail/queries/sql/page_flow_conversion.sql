WITH ${shared/page_steps},
moves AS (
    SELECT page_id, count(*) AS transitions FROM page_steps
    WHERE CASE WHEN page_id BETWEEN 1 AND 6 THEN next_page_id = page_id + 1 END GROUP BY ALL
),
views AS (SELECT page_id, count(*) AS page_visits FROM user_visit_action GROUP BY ALL)
SELECT page_id || '-' || (page_id + 1) AS page_flow, transitions, page_visits, transitions / page_visits AS rate
FROM moves JOIN views USING (page_id)
