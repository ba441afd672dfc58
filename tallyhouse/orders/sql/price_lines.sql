-- Basket elements at catalogue prices.
WITH elements AS (
    SELECT checkout_id, generate_subscripts(basket, 1)::INT AS line_no, unnest(basket, recursive := TRUE)
    FROM (SELECT DISTINCT checkout_id, basket FROM checkouts)
)
SELECT checkout_id, line_no, product_id, quantity,
       CASE WHEN store_id IS NULL THEN 'unknown_product'
            WHEN is_active IS DISTINCT FROM 1 THEN 'inactive_product'
            WHEN coalesce(quantity, 0) < 1 THEN 'bad_quantity'
            WHEN price_factor IS NULL THEN 'no_factor' END AS problem,
       if(problem IS NULL, round(greatest(0, unit_price * price_factor), 2), NULL) AS unit_price_at_purchase,
       quantity * unit_price_at_purchase AS line_subtotal, line_subtotal - line_subtotal AS line_discount,
       line_subtotal AS line_total
FROM elements LEFT JOIN products USING (product_id)
