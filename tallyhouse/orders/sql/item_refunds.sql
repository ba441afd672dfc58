-- The refund due for each unpriced return item.
SELECT DISTINCT return_item_id, return_id, order_item_id, return_quantity, unit_price_at_purchase,
       if(order_id IS NULL, NULL, greatest(0, return_quantity * unit_price_at_purchase)) AS refund_due
FROM return_items LEFT JOIN order_items USING (order_item_id)
WHERE refund_amount IS NULL
