-- Sizes, checks and report headlines of the loaded tables.
WITH ${loaded_tables}
FROM (
    WITH stores AS (FROM loaded_stores),
         customers AS (FROM loaded_customers),
         categories AS (FROM loaded_categories),
         products AS (FROM loaded_products),
         promotions AS (FROM loaded_promotions),
         store_orders AS (FROM loaded_store_orders),
         order_items AS (FROM loaded_order_items),
         payments AS (FROM loaded_payments),
         order_promotions AS (FROM loaded_order_promotions),
         order_returns AS (FROM loaded_order_returns),
         return_items AS (FROM loaded_return_items)
    SELECT 'load' AS stage, table_name AS name, 1 AS "position", NULL::TEXT AS subject, row_count::DECIMAL(18, 2) AS result
    FROM (${table_row_counts})
    UNION ALL
    SELECT 'validate', check_name, 1, NULL, result FROM (${validation_report})
    UNION ALL
    SELECT 'analyse', * FROM (${analysis_report_pack})
)
