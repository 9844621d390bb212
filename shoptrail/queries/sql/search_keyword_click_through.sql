WITH ${shared/visits},
searches AS (
    SELECT translate(trim(search_keyword, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS keyword, session_id, sec
    FROM visits WHERE session_id IS NOT NULL AND sec IS NOT NULL AND trim(search_keyword, ' ') <> ''
),
clicks AS (SELECT session_id, sec FROM visits WHERE kind = 'click' AND sec IS NOT NULL)
SELECT keyword, count(*) AS searches, count(DISTINCT s.session_id) AS sessions, count(*) FILTER (c.sec <= s.sec + 60) AS followed,
       followed / searches AS click_rate
FROM searches s ASOF LEFT JOIN clicks c ON c.session_id = s.session_id AND s.sec < c.sec GROUP BY keyword
