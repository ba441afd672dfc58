-- The lines of the orders that count as trade.
SELECT order_items.*, store_id, customer_id, order_datetime
FROM order_items JOIN store_orders USING (order_id)
WHERE order_status <> 'cancelled'
