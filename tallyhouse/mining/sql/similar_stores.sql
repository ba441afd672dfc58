-- Pairs of stores with at least twenty customers each that share 15% of them or more.
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY store_id) AS size
    FROM (SELECT DISTINCT store_id, customer_id FROM store_orders
          WHERE order_status <> 'cancelled' AND customer_id IS NOT NULL)
    QUALIFY size >= 20
)
SELECT a.store_id AS store_a, b.store_id AS store_b, a.size AS customers_a, b.size AS customers_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences a JOIN audiences b USING (customer_id)
WHERE a.store_id < b.store_id
GROUP BY a.store_id, b.store_id, a.size, b.size
HAVING 100 * count(*) >= 15 * (a.size + b.size - count(*))
