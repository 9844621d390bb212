WITH ${shared/page_steps}
SELECT page_id, count(*) AS visits, count(*) FILTER (step_no = 1) AS entries, count(*) FILTER (next_page_id IS NULL) AS exits,
       count(*) FILTER (step_no = 1 AND next_page_id IS NULL) AS bounces, exits / visits AS exit_rate
FROM page_steps GROUP BY page_id
