-- Returns whose total is more than a cent off their items.
WITH summed AS (
    SELECT return_id, order_id, refund_total, coalesce(sum(refund_amount), 0) AS item_refund_total,
           refund_total - item_refund_total AS gap
    FROM order_returns LEFT JOIN (SELECT DISTINCT * FROM return_items) USING (return_id)
    GROUP BY return_id, order_id, refund_total
)
SELECT *, gap < 0 AND EXISTS (FROM payments WHERE order_id = summed.order_id AND amount_paid = refund_total)
              AS explained_by_cap
FROM summed
WHERE abs(gap) > 0.01
