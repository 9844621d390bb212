WITH ${shared/visits},
days AS (
    SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, action_date::DATE AS day FROM visits WHERE user_id IS NOT NULL AND sec IS NOT NULL)
)
SELECT day::VARCHAR AS action_date, count(*) AS active_users, count(*) FILTER (day = first_day) AS new_users,
       (SELECT count(DISTINCT user_id) FROM days week WHERE week.day BETWEEN days.day - 6 AND days.day) AS active_7d
FROM days GROUP BY day
