-- The query adds a task id, which is new in every run.
WITH ${shared/hot_categories}
SELECT * FROM hot
