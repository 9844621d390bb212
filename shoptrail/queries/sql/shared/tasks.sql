tasks AS (
    SELECT task_id, params ->> 'targetPageFlow' AS flow,
           CASE WHEN trim(params ->> 'startDate', ' ') <> '' THEN params ->> 'startDate' END AS start_date,
           CASE WHEN trim(params ->> 'endDate', ' ') <> '' THEN params ->> 'endDate' END AS end_date
    FROM (SELECT task_id, CASE WHEN json_valid(params_json) THEN params_json END AS params FROM report_conditions)
    WHERE json_type(params) = 'OBJECT'
)
