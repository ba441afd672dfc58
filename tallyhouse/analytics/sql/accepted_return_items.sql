-- Each item of an accepted return once, with the order and product of its line.
SELECT item.*, return_reason_group, order_items.order_id, product_id
FROM (SELECT DISTINCT * FROM return_items) item
JOIN order_returns USING (return_id)
JOIN order_items USING (order_item_id)
WHERE return_status IN ('approved', 'received', 'refunded')
