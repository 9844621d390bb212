WITH items AS (
    SELECT DISTINCT basket, item
    FROM (SELECT basket, unnest(string_split(order_product_ids, ',')) AS item FROM (SELECT *, row_number() OVER () AS basket FROM user_visit_action))
    WHERE item <> ''
),
held AS (SELECT *, count(*) OVER (PARTITION BY item) AS holding FROM items)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS baskets,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.holding * b.holding) AS lift
FROM held a JOIN held b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.holding, b.holding HAVING count(*) >= 2
