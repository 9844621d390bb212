WITH ${shared/visits},
days AS (
    SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS cohort
    FROM (SELECT DISTINCT user_id, action_date::DATE AS day FROM visits WHERE user_id IS NOT NULL AND sec IS NOT NULL)
),
sizes AS (SELECT cohort, count(DISTINCT user_id) AS size FROM days GROUP BY ALL)
SELECT cohort::VARCHAR AS cohort_date, (day - cohort)::INT AS days_after, count(*) AS users, count(*) / size AS retention
FROM days JOIN sizes USING (cohort) GROUP BY cohort, day, size
