-- Order lines that were entered twice, sell another store's product or do not add up.
SELECT order_item_id, order_id,
       CASE WHEN product_id IS NOT NULL AND row_number() OVER alike > 1 THEN 'entered_twice'
            WHEN products.store_id <> store_orders.store_id THEN 'other_store'
            WHEN line_subtotal <> quantity * unit_price_at_purchase THEN 'wrong_subtotal'
            WHEN line_total + coalesce(line_discount, 0) <> line_subtotal THEN 'wrong_total' END AS problem,
       line_total
FROM order_items LEFT JOIN products USING (product_id) LEFT JOIN store_orders USING (order_id)
WINDOW alike AS (PARTITION BY order_id, product_id, quantity, unit_price_at_purchase ORDER BY order_item_id)
QUALIFY problem IS NOT NULL
