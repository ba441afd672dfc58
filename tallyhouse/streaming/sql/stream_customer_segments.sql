-- Every customer's segment and spend once all orders have arrived.
SELECT customer_id, orders, sum(order_total) AS spend, customer_segment,
       list(order_datetime ORDER BY order_datetime)[2] AS occasional_since,
       list(order_datetime ORDER BY order_datetime)[6] AS repeat_since
FROM (${customer_segments}) JOIN store_orders USING (customer_id)
WHERE order_status <> 'cancelled'
GROUP BY customer_id, orders, customer_segment
