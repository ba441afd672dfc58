-- The outcome of every payment once all have arrived.
WITH arrived AS (SELECT DISTINCT *, amount_paid < 0 OR currency IS NULL AS invalid FROM payments)
SELECT payment_id, order_id, amount_paid,
       CASE WHEN invalid THEN 'invalid'
            WHEN order_id NOT IN (SELECT order_id FROM store_orders) THEN 'unknown_order'
            WHEN row_number() OVER (PARTITION BY order_id, invalid ORDER BY payment_id) > 1 THEN 'surplus'
            ELSE 'accepted' END AS outcome
FROM arrived
