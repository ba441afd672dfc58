-- Missing values in each required column.
FROM (
    SELECT 'stores', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (store_city, store_country))) AS "\0" FROM stores) ON COLUMNS(*))
    UNION ALL SELECT 'customers', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (customer_city, customer_country))) AS "\0" FROM customers) ON COLUMNS(*))
    UNION ALL SELECT 'categories', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (category_desc))) AS "\0" FROM categories) ON COLUMNS(*))
    UNION ALL SELECT 'products', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM products) ON COLUMNS(*))
    UNION ALL SELECT 'promotions', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM promotions) ON COLUMNS(*))
    UNION ALL SELECT 'store_orders', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM store_orders) ON COLUMNS(*))
    UNION ALL SELECT 'order_items', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM order_items) ON COLUMNS(*))
    UNION ALL SELECT 'payments', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM payments) ON COLUMNS(*))
    UNION ALL SELECT 'order_promotions', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM order_promotions) ON COLUMNS(*))
    UNION ALL SELECT 'order_returns', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM order_returns) ON COLUMNS(*))
    UNION ALL SELECT 'return_items', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (item_reason_detail))) AS "\0" FROM return_items) ON COLUMNS(*))
) AS report(table_name, rule, violations)
