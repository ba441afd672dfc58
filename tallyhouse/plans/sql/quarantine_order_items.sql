-- Each order line that breaks a rule, with all its reasons.
SELECT order_item_id, order_id,
       concat_ws(',',
           if(line_discount IS NULL, 'null:line_discount', NULL),
           if(line_subtotal IS NULL, 'null:line_subtotal', NULL),
           if(line_total IS NULL, 'null:line_total', NULL),
           if(order_id IS NULL, 'null:order_id', NULL),
           if(order_item_id IS NULL, 'null:order_item_id', NULL),
           if(product_id IS NULL, 'null:product_id', NULL),
           if(quantity IS NULL, 'null:quantity', NULL),
           if(unit_price_at_purchase IS NULL, 'null:unit_price_at_purchase', NULL),
           if(order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM store_orders), 'orphan:order_id', NULL),
           if(product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products), 'orphan:product_id', NULL),
           if(line_discount < 0, 'range:line_discount', NULL),
           if(line_subtotal < 0, 'range:line_subtotal', NULL),
           if(line_total < 0, 'range:line_total', NULL),
           if(quantity < 1, 'range:quantity', NULL),
           if(unit_price_at_purchase < 0, 'range:unit_price_at_purchase', NULL)) AS reasons
FROM order_items
WHERE reasons <> ''
