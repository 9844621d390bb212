SELECT * FROM user_visit_action WHERE action_time BETWEEN '2024-01-05' AND '2024-01-10'
