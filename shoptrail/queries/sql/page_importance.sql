WITH RECURSIVE ${shared/page_steps},
pages AS (SELECT page_id, count(next_page_id) AS leaving, count(*) OVER () AS page_count FROM page_steps GROUP BY page_id),
links AS (SELECT page_id, next_page_id, count(*) AS moves FROM page_steps WHERE next_page_id IS NOT NULL GROUP BY ALL),
scores AS (
    SELECT 0 AS iteration, page_id, 1 / page_count AS score FROM pages
    UNION ALL
    SELECT iteration + 1, target, sum(amount) FROM (
        SELECT iteration, next_page_id AS target, 0.85 * score * moves / leaving AS amount
        FROM scores JOIN pages USING (page_id) JOIN links USING (page_id)
        UNION ALL
        SELECT iteration, page_id, (0.15 + 0.85 * sum(if(leaving = 0, score, 0)) OVER ()) / page_count
        FROM scores JOIN pages USING (page_id)
    ) WHERE iteration < 20 GROUP BY ALL
)
SELECT page_id, score FROM scores WHERE iteration = 20
