-- Sets of two to four products that lie in at least twenty baskets.
WITH items AS (
    SELECT DISTINCT order_id, product_id FROM (${live_lines}) WHERE product_id IS NOT NULL
), singles AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) / (SELECT count(DISTINCT order_id) FROM items) AS own_share
    FROM items
    QUALIFY count(*) OVER (PARTITION BY product_id) >= 20
), pairs AS (
    SELECT order_id, [a.product_id, b.product_id] AS members, a.own_share * b.own_share AS chance
    FROM singles a JOIN singles b USING (order_id)
    WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY members) >= 20
), triples AS (
    SELECT order_id, list_append(members, product_id) AS members, chance * own_share AS chance
    FROM pairs JOIN singles USING (order_id)
    WHERE product_id > pairs.members[-1]
    QUALIFY count(*) OVER (PARTITION BY pairs.members, product_id) >= 20
), quadruples AS (
    SELECT order_id, list_append(members, product_id) AS members, chance * own_share AS chance
    FROM triples JOIN singles USING (order_id)
    WHERE product_id > triples.members[-1]
)
SELECT array_to_string(members, ',') AS product_ids, len(members)::INT AS set_size, count(*) AS orders,
       count(*) / (SELECT count(DISTINCT order_id) FROM items) / any_value(chance) AS lift
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY members
HAVING count(*) >= 20
