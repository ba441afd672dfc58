-- Rows whose store, customer, order or product is missing or unknown.
SELECT 'products' AS table_name, 'store_id' AS column_name, product_id AS row_id, store_id AS missing_id
FROM products ANTI JOIN stores USING (store_id)
UNION ALL
SELECT 'store_orders', 'store_id', order_id, store_id FROM store_orders ANTI JOIN stores USING (store_id)
UNION ALL
SELECT 'store_orders', 'customer_id', order_id, customer_id FROM store_orders ANTI JOIN customers USING (customer_id)
UNION ALL
SELECT 'order_items', 'order_id', order_item_id, order_id FROM order_items ANTI JOIN store_orders USING (order_id)
UNION ALL
SELECT 'order_items', 'product_id', order_item_id, product_id FROM order_items ANTI JOIN products USING (product_id)
