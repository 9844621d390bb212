traffic_lines AS (
    SELECT file_name, line_no, fields[2] AS phone,
           CASE WHEN regexp_full_match(fields[-3], '[+-]?[0-9]+') THEN try_cast(fields[-3] AS BIGINT) END AS up,
           CASE WHEN regexp_full_match(fields[-2], '[+-]?[0-9]+') THEN try_cast(fields[-2] AS BIGINT) END AS down,
           CASE WHEN len(fields) < 5 THEN 'too_few_fields' WHEN up IS NULL OR down IS NULL THEN 'bad_number' END AS reject_reason
    FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS fields FROM flow_log)
),
phone_totals AS (
    SELECT phone, count(*) AS records, sum(up)::BIGINT AS up_bytes, sum(down)::BIGINT AS down_bytes,
           (sum(up) + sum(down))::BIGINT AS total_bytes
    FROM traffic_lines WHERE reject_reason IS NULL GROUP BY phone
)
