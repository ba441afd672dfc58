-- Returned items that break a rule.
SELECT return_item_id, return_id, order_item_id,
       CASE WHEN header.order_id IS NULL THEN 'unknown_return'
            WHEN line.order_id IS NULL THEN 'unknown_line'
            WHEN line.order_id <> header.order_id THEN 'other_order'
            WHEN placed.order_id IS NULL THEN 'not_returnable'
            WHEN header.customer_id IS DISTINCT FROM placed.customer_id THEN 'other_customer'
            WHEN return_request_date < order_datetime THEN 'before_order'
            WHEN sum(return_quantity) OVER (PARTITION BY order_item_id ORDER BY return_item_id) > quantity
                THEN 'over_returned'
       END AS problem
FROM (SELECT DISTINCT * FROM return_items)
LEFT JOIN order_returns header USING (return_id)
LEFT JOIN order_items line USING (order_item_id)
LEFT JOIN (${returnable_orders}) placed ON placed.order_id = header.order_id
WHERE return_status IS DISTINCT FROM 'rejected'
QUALIFY problem IS NOT NULL
