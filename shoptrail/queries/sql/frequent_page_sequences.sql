WITH ${shared/page_steps},
bar AS (SELECT greatest(10, count(DISTINCT session_id) / 100) AS sessions FROM page_steps),
ones AS (
    SELECT session_id, [page_id] AS pages, min(step_no) AS ends FROM page_steps GROUP BY session_id, page_id
    QUALIFY count(*) OVER (PARTITION BY page_id) >= (FROM bar)
),
common AS (SELECT * FROM page_steps WHERE page_id IN (SELECT pages[1] FROM ones)),
later AS (
    SELECT a.session_id, a.step_no AS ends, b.page_id, b.step_no
    FROM (SELECT * FROM common JOIN (SELECT session_id, pages[1] AS next_page FROM ones) USING (session_id)) a
    ASOF JOIN common b ON a.session_id = b.session_id AND a.next_page = b.page_id AND a.step_no < b.step_no
),
twos AS (
    SELECT session_id, list_append(p.pages, page_id) AS pages, step_no AS ends FROM ones p JOIN later USING (session_id, ends)
    QUALIFY count(*) OVER (PARTITION BY p.pages, page_id) >= (FROM bar)
),
threes AS (
    SELECT session_id, list_append(p.pages, page_id) AS pages, step_no AS ends FROM twos p JOIN later USING (session_id, ends)
    QUALIFY count(*) OVER (PARTITION BY p.pages, page_id) >= (FROM bar)
),
fours AS (
    SELECT session_id, list_append(p.pages, page_id) AS pages, step_no AS ends FROM threes p JOIN later USING (session_id, ends)
    QUALIFY count(*) OVER (PARTITION BY p.pages, page_id) >= (FROM bar)
)
SELECT array_to_string(found.pages, '-') AS pages, len(found.pages)::INT AS page_count, count(*) AS sessions
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) found GROUP BY found.pages
