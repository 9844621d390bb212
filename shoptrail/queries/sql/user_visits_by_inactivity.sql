WITH ${shared/visits},
paused AS (
    SELECT *, coalesce(sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec) > 1800, true) AS opens
    FROM visits WHERE user_id IS NOT NULL AND sec IS NOT NULL
),
numbered AS (SELECT *, (sum(opens::INT) OVER (PARTITION BY user_id ORDER BY sec))::BIGINT AS visit_no FROM paused)
SELECT user_id, visit_no, min(action_time) AS start_time, max(action_time) AS end_time, count(*) AS actions,
       count(DISTINCT session_id) AS logged_sessions
FROM numbered GROUP BY ALL
