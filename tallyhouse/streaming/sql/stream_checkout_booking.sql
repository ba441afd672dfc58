-- The outcome of every checkout once all have arrived.
SELECT DISTINCT checkout_id, if(order_total IS NULL, 'rejected', 'booked') AS outcome,
       if(order_total IS NULL, NULL, len(basket))::INT AS line_count, order_subtotal, discount_total, order_total, amount_paid
FROM checkouts LEFT JOIN (${checkout_booking}) USING (checkout_id)
