-- The rows of the archive of closed stores, as reachability over all references between rows.
WITH RECURSIVE all_rows(table_name, row_id) AS (
    SELECT 'stores', store_id FROM stores
    UNION ALL SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'categories', category_id FROM categories
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'promotions', promo_id FROM promotions
    UNION ALL SELECT 'store_orders', order_id FROM store_orders
    UNION ALL SELECT 'order_items', order_item_id FROM order_items
    UNION ALL SELECT DISTINCT 'payments', payment_id FROM payments
    UNION ALL SELECT 'order_promotions', order_promo_id FROM order_promotions
    UNION ALL SELECT 'order_returns', return_id FROM order_returns
    UNION ALL SELECT DISTINCT 'return_items', return_item_id FROM return_items
), links(table_name, row_id, parent, parent_id, is_owner) AS (
    SELECT 'products', product_id, 'stores', store_id, TRUE FROM products
    UNION ALL SELECT 'products', product_id, 'categories', category_id, FALSE FROM products
    UNION ALL SELECT 'promotions', promo_id, 'stores', store_id, TRUE FROM promotions
    UNION ALL SELECT 'store_orders', order_id, 'stores', store_id, TRUE FROM store_orders
    UNION ALL SELECT 'store_orders', order_id, 'customers', customer_id, FALSE FROM store_orders
    UNION ALL SELECT 'order_items', order_item_id, 'store_orders', order_id, TRUE FROM order_items
    UNION ALL SELECT 'order_items', order_item_id, 'products', product_id, FALSE FROM order_items
    UNION ALL SELECT 'payments', payment_id, 'store_orders', order_id, TRUE FROM payments
    UNION ALL SELECT 'order_promotions', order_promo_id, 'store_orders', order_id, TRUE FROM order_promotions
    UNION ALL SELECT 'order_promotions', order_promo_id, 'promotions', promo_id, FALSE FROM order_promotions
    UNION ALL SELECT 'order_returns', return_id, 'store_orders', order_id, TRUE FROM order_returns
    UNION ALL SELECT 'order_returns', return_id, 'customers', customer_id, FALSE FROM order_returns
    UNION ALL SELECT 'return_items', return_item_id, 'order_returns', return_id, TRUE FROM return_items
    UNION ALL SELECT 'return_items', return_item_id, 'order_items', order_item_id, FALSE FROM return_items
), retired(table_name, row_id) AS (
    SELECT 'stores', store_id FROM stores WHERE store_status = 'closed'
    UNION
    SELECT links.table_name, links.row_id
    FROM links JOIN retired ON is_owner AND parent = retired.table_name AND parent_id = retired.row_id
), archived(table_name, row_id) AS (
    FROM retired UNION SELECT parent, parent_id FROM archived JOIN links USING (table_name, row_id)
), working(table_name, row_id) AS (
    FROM all_rows ANTI JOIN retired USING (table_name, row_id)
    UNION SELECT parent, parent_id FROM working JOIN links USING (table_name, row_id)
)
SELECT table_name, row_id,
       CASE WHEN working.row_id IS NULL THEN 'moved' WHEN retired.row_id IS NULL THEN 'copied' ELSE 'pinned' END AS disposition
FROM all_rows JOIN archived USING (table_name, row_id)
LEFT JOIN working USING (table_name, row_id) LEFT JOIN retired USING (table_name, row_id)
