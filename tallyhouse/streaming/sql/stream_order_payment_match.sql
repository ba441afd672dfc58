-- Whether each order was paid within two hours, once everything has arrived.
SELECT placed.order_id, count(attempt.payment_id) AS attempts,
       CASE WHEN attempts = 0 THEN 'timed_out' WHEN bool_and(payment_status = 'failed') THEN 'failed' ELSE 'paid' END
           AS outcome,
       first(attempt.payment_id ORDER BY payment_datetime, attempt.payment_id) FILTER (payment_status <> 'failed')
           AS payment_id,
       min(payment_datetime) FILTER (payment_status <> 'failed') AS paid_at
FROM store_orders placed
LEFT JOIN (SELECT DISTINCT * FROM payments) attempt
    ON attempt.order_id = placed.order_id AND payment_datetime BETWEEN order_datetime AND order_datetime + INTERVAL 2 HOUR
GROUP BY placed.order_id
