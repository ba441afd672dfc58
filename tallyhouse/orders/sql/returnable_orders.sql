-- Delivered orders with their first collected payment.
SELECT order_id, customer_id, order_datetime, payment_id, amount_paid
FROM store_orders JOIN payments USING (order_id)
WHERE order_status = 'delivered' AND payment_status IN ('succeeded', 'partial_refund', 'refunded')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_id) = 1
