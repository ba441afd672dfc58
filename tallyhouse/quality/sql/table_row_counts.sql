-- The size of each table.
FROM (
    SELECT 'stores', count(*) FROM stores
    UNION ALL SELECT 'customers', count(*) FROM customers
    UNION ALL SELECT 'categories', count(*) FROM categories
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'promotions', count(*) FROM promotions
    UNION ALL SELECT 'store_orders', count(*) FROM store_orders
    UNION ALL SELECT 'order_items', count(*) FROM order_items
    UNION ALL SELECT 'payments', count(*) FROM payments
    UNION ALL SELECT 'order_promotions', count(*) FROM order_promotions
    UNION ALL SELECT 'order_returns', count(*) FROM order_returns
    UNION ALL SELECT 'return_items', count(*) FROM return_items
) AS report(table_name, row_count)
