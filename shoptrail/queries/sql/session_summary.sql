WITH ${shared/visits}
SELECT session_id, min(action_time) AS start_time, max(action_time) AS end_time, max(sec) - min(sec) AS duration_seconds,
       count(*) AS actions, count(DISTINCT user_id) AS users, count(DISTINCT page_id) AS pages, count(search_keyword) AS searches,
       count(*) FILTER (kind = 'click') AS clicks, count(*) FILTER (kind = 'order') AS orders, count(*) FILTER (kind = 'pay') AS payments
FROM visits WHERE session_id IS NOT NULL AND sec IS NOT NULL GROUP BY session_id
