-- The payment of each bookable checkout.
SELECT checkout_id, order_datetime + to_minutes(payment_delay_minutes) AS payment_datetime, payment_method,
       if(order_status = 'cancelled' AND voided, 'failed', gateway_status) AS payment_status, amount_paid,
       'GBP' AS currency
FROM (SELECT DISTINCT * EXCLUDE (basket) FROM checkouts) JOIN (${checkout_booking}) USING (checkout_id)
