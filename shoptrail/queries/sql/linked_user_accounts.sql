WITH RECURSIVE logins AS (SELECT DISTINCT user_id, session_id FROM user_visit_action WHERE user_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM logins a JOIN logins b USING (session_id)
    WHERE session_id <> '' AND a.user_id <> b.user_id
),
connected AS (
    SELECT user_id, user_id AS member FROM logins
    UNION
    SELECT c.user_id, l.other FROM connected c JOIN links l ON l.user_id = c.member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM connected GROUP BY user_id
