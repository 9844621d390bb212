WITH ${shared/page_steps}
SELECT page_id AS from_page, next_page_id AS to_page, count(*) AS transitions, count(DISTINCT session_id) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS share
FROM page_steps WHERE next_page_id IS NOT NULL GROUP BY page_id, next_page_id
