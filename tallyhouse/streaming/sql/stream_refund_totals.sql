-- What each return is due once all its items have arrived.
WITH caps AS (
    SELECT order_id, arg_min(amount_paid, payment_id) AS cap
    FROM payments
    WHERE payment_status IN ('succeeded', 'partial_refund', 'refunded')
    GROUP BY order_id
)
SELECT return_id, count(*) AS item_count,
       sum(coalesce(refund_amount, greatest(0, return_quantity * unit_price_at_purchase))) AS item_refund_total,
       greatest(0, least(item_refund_total, coalesce(cap, 0))) AS refund_due
FROM order_returns
LEFT JOIN caps USING (order_id)
JOIN (SELECT DISTINCT * FROM return_items) USING (return_id)
LEFT JOIN order_items USING (order_item_id)
GROUP BY return_id, cap
