-- One costed row per line of a live order.
SELECT order_item_id, line.order_id, order_datetime::DATE AS order_date, stores.store_id, customers.customer_id,
       products.product_id, categories.category_id, quantity, line_total AS revenue, quantity * unit_cost AS "cost",
       allocated_discount AS discount, coalesce(units, 0)::BIGINT AS units_returned, coalesce(refunded, 0) AS refunds,
       revenue - "cost" - discount - refunds AS net_contribution
FROM order_items line
JOIN (${line_discount_allocation}) USING (order_item_id)
JOIN store_orders header ON header.order_id = line.order_id
LEFT JOIN stores ON stores.store_id = header.store_id
LEFT JOIN customers ON customers.customer_id = header.customer_id
LEFT JOIN products ON products.product_id = line.product_id
LEFT JOIN categories ON categories.category_id = products.category_id
LEFT JOIN (SELECT order_item_id, sum(return_quantity) AS units, sum(refund_amount) AS refunded
           FROM (${accepted_return_items}) GROUP BY order_item_id) USING (order_item_id)
