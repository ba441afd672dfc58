-- How many rows of each table a load reads, drops as repeats, rejects and accepts.
WITH ${loaded_tables}, sizes(table_name, distinct_rows, loaded_rows) AS (
    SELECT 'stores', count(DISTINCT landed), (SELECT count(*) FROM loaded_stores) FROM stores landed
    UNION ALL SELECT 'customers', count(DISTINCT landed), (SELECT count(*) FROM loaded_customers)
        FROM customers landed
    UNION ALL SELECT 'categories', count(DISTINCT landed), (SELECT count(*) FROM loaded_categories)
        FROM categories landed
    UNION ALL SELECT 'products', count(DISTINCT landed), (SELECT count(*) FROM loaded_products) FROM products landed
    UNION ALL SELECT 'promotions', count(DISTINCT landed), (SELECT count(*) FROM loaded_promotions)
        FROM promotions landed
    UNION ALL SELECT 'store_orders', count(DISTINCT landed), (SELECT count(*) FROM loaded_store_orders)
        FROM store_orders landed
    UNION ALL SELECT 'order_items', count(DISTINCT landed), (SELECT count(*) FROM loaded_order_items)
        FROM order_items landed
    UNION ALL SELECT 'payments', count(DISTINCT landed), (SELECT count(*) FROM loaded_payments) FROM payments landed
    UNION ALL SELECT 'order_promotions', count(DISTINCT landed), (SELECT count(*) FROM loaded_order_promotions)
        FROM order_promotions landed
    UNION ALL SELECT 'order_returns', count(DISTINCT landed), (SELECT count(*) FROM loaded_order_returns)
        FROM order_returns landed
    UNION ALL SELECT 'return_items', count(DISTINCT landed), (SELECT count(*) FROM loaded_return_items)
        FROM return_items landed
)
SELECT table_name, row_count AS rows_read, row_count - distinct_rows AS repeated_rows,
       distinct_rows - loaded_rows AS rejected_rows, loaded_rows
FROM sizes JOIN (${table_row_counts}) USING (table_name)
