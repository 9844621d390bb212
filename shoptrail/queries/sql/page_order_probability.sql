WITH RECURSIVE ${shared/visits},
steps AS (
    SELECT page_id, kind IS NOT DISTINCT FROM 'order' AS orders,
           lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id, kind IS NOT DISTINCT FROM 'order') AS next_page_id
    FROM visits WHERE session_id IS NOT NULL AND page_id IS NOT NULL AND action_time IS NOT NULL
),
chances AS (
    SELECT 0 AS iteration, page_id, count(*) AS visits, 0::DOUBLE AS probability FROM steps GROUP BY page_id
    UNION ALL
    SELECT own.iteration + 1, s.page_id, count(*), avg(if(s.orders, 1, coalesce(onward.probability, 0)))
    FROM steps s JOIN chances own ON own.page_id = s.page_id LEFT JOIN chances onward ON onward.page_id = s.next_page_id
    WHERE own.iteration < 20 GROUP BY ALL
)
SELECT page_id, visits, probability FROM chances WHERE iteration = 20
