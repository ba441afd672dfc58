-- What settling does to each return.
WITH summed AS (
    SELECT return_id, header.order_id, refund_total AS stored_total,
           count(return_item_id) FILTER (refund_amount IS NULL) AS open_items,
           count(*) FILTER (refund_amount IS NULL AND line.order_id = header.order_id) AS open_items_of_order,
           coalesce(sum(refund_amount), 0) AS total_before,
           sum(coalesce(refund_amount, greatest(0, return_quantity * unit_price_at_purchase))) AS total_after
    FROM order_returns header
    LEFT JOIN (SELECT DISTINCT * FROM return_items) USING (return_id)
    LEFT JOIN order_items line USING (order_item_id)
    GROUP BY ALL
)
SELECT return_id,
       CASE WHEN open_items = 0 THEN 'untouched'
            WHEN open_items = open_items_of_order AND amount_paid IS NOT NULL THEN 'settled' ELSE 'held' END AS outcome,
       if(outcome = 'settled', open_items, 0) AS items_priced,
       if(outcome = 'settled', total_after, total_before) AS item_refund_total,
       if(outcome = 'settled', greatest(0, least(total_after, amount_paid)), stored_total) AS refund_total
FROM summed LEFT JOIN (${returnable_orders}) USING (order_id)
