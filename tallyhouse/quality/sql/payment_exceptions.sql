-- Order ids without exactly one right payment.
SELECT order_id,
       CASE WHEN order_total IS NULL THEN 'no_order'
            WHEN count(payment_id) = 0 THEN 'no_payment'
            WHEN count(payment_id) > 1 THEN 'several_payments'
            WHEN bool_or(paid.amount_paid <> if(payment_status = 'failed', 0, order_total)) THEN 'wrong_amount'
            WHEN bool_or(payment_datetime < order_datetime) THEN 'paid_before_order' END AS problem,
       count(payment_id) AS payment_count, coalesce(sum(paid.amount_paid), 0) AS amount_paid, order_total
FROM store_orders FULL JOIN (SELECT DISTINCT * FROM payments) paid USING (order_id)
GROUP BY order_id, order_total
HAVING problem IS NOT NULL
