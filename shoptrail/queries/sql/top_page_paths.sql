WITH ${shared/page_steps},
paths AS (
    SELECT session_id, page_id AS page_1, lead(page_id) OVER stays AS page_2, lead(page_id, 2) OVER stays AS page_3
    FROM page_steps WHERE next_page_id IS DISTINCT FROM page_id
    WINDOW stays AS (PARTITION BY session_id ORDER BY step_no)
)
SELECT row_number() OVER (ORDER BY count(*) DESC, page_1, page_2, page_3)::INT AS ranking, page_1, page_2, page_3,
       count(*) AS occurrences, count(DISTINCT session_id) AS sessions
FROM paths WHERE page_3 IS NOT NULL GROUP BY page_1, page_2, page_3 QUALIFY ranking <= 100
