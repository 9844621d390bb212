WITH ${shared/visits},
lists AS MATERIALIZED (
    SELECT row_number() OVER () AS list_no, * FROM (
        SELECT action_date, action_time, session_id, user_id, city_id,
               unnest(['order', 'pay']) AS kind, unnest([order_product_ids, pay_product_ids]) AS ids
        FROM visits WHERE sec IS NOT NULL)
),
items AS (
    SELECT *, count(*) AS quantity
    FROM (SELECT * EXCLUDE (ids), unnest(string_split(ids, ',')) AS item FROM lists) WHERE item <> '' GROUP BY ALL
)
SELECT action_date, action_time, session_id, user_id, kind, item, quantity, product_name, extend_info,
       age, professional, gender, city_name, area
FROM items LEFT JOIN product_info ON product_id::VARCHAR = item
           LEFT JOIN user_info USING (user_id) LEFT JOIN city_info USING (city_id)
