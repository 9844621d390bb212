WITH RECURSIVE ${shared/page_steps},
pages AS (SELECT DISTINCT page_id FROM page_steps),
links AS (
    SELECT page_id, next_page_id FROM page_steps WHERE page_id <> next_page_id GROUP BY ALL HAVING count(DISTINCT session_id) >= 2
),
reached (page_id, hops, via_page_id) USING KEY (page_id) AS (
    SELECT page_id, 0, NULL::BIGINT FROM pages WHERE page_id = 1
    UNION ALL
    SELECT next_page_id, min(hops) + 1, min(page_id) FROM reached JOIN links USING (page_id)
    WHERE next_page_id NOT IN (SELECT page_id FROM recurring.reached) GROUP BY next_page_id
)
SELECT page_id, hops, via_page_id FROM pages LEFT JOIN reached USING (page_id)
