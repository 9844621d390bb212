WITH RECURSIVE ${shared/ad_clicks},
moments AS (SELECT DISTINCT userid, adid, ts_ms FROM ad_clicks),
links AS (
    SELECT a.userid, b.userid AS other FROM moments a JOIN moments b USING (adid, ts_ms)
    WHERE a.userid <> b.userid GROUP BY ALL HAVING count(*) >= 3
),
connected AS (
    SELECT userid, userid AS member FROM links
    UNION
    SELECT c.userid, l.other FROM connected c JOIN links l ON l.userid = c.member
)
SELECT userid, min(member) AS ring_id, count(*) AS ring_size FROM connected GROUP BY userid
