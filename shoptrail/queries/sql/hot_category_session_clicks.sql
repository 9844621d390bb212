WITH ${shared/hot_categories}
SELECT category_id, session_id, count(*) AS click_count FROM hot_clicks WHERE session_id IS NOT NULL GROUP BY ALL
