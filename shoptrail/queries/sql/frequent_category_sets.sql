WITH ${shared/visits},
baskets AS (
    SELECT row_number() OVER () AS basket, list_distinct(list_filter(string_split(order_category_ids, ','), lambda id: id <> '')) AS ids
    FROM visits WHERE kind = 'order' AND len(ids) > 0
),
bar AS (SELECT greatest(5, count(*) / 200) FROM baskets),
ones AS (
    SELECT basket, [id] AS ids FROM (SELECT basket, unnest(ids) AS id FROM baskets)
    QUALIFY count(*) OVER (PARTITION BY id) >= (FROM bar)
),
twos AS (
    SELECT basket, a.ids || b.ids AS ids FROM ones a JOIN ones b USING (basket) WHERE b.ids[1] > a.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY a.ids, b.ids) >= (FROM bar)
),
threes AS (
    SELECT basket, a.ids || b.ids AS ids FROM twos a JOIN ones b USING (basket) WHERE b.ids[1] > a.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY a.ids, b.ids) >= (FROM bar)
),
fours AS (
    SELECT basket, a.ids || b.ids AS ids FROM threes a JOIN ones b USING (basket) WHERE b.ids[1] > a.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY a.ids, b.ids) >= (FROM bar)
)
SELECT array_to_string(ids, ',') AS categories, len(ids)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT count(*) FROM baskets) AS support
FROM (FROM ones UNION ALL FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY ids
