WITH ${shared/hot_categories}
SELECT count(*) AS all_rows, count(*) FILTER (kind = 'click') AS click_rows,
       (SELECT count(*) FROM hot_clicks) AS hot_click_rows,
       (SELECT count(DISTINCT session_id) FROM hot_clicks) AS hot_sessions
FROM visits
