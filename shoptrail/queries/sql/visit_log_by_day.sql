WITH ${shared/visits},
kept AS (SELECT *, coalesce(action_date, 'invalid') AS folder, count(*) AS copies FROM visits GROUP BY ALL)
SELECT folder, count(*) AS kept_rows, sum(copies - 1)::BIGINT AS dropped_copies, count(*) FILTER (date > action_date) AS late_rows
FROM kept GROUP BY folder
