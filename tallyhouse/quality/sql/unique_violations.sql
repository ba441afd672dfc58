-- Surplus rows on each primary and unique key.
FROM (
    SELECT 'stores', 'store_id', count(store_id) - count(DISTINCT store_id) FROM stores
    UNION ALL SELECT 'customers', 'customer_id', count(customer_id) - count(DISTINCT customer_id) FROM customers
    UNION ALL SELECT 'categories', 'category_id', count(category_id) - count(DISTINCT category_id) FROM categories
    UNION ALL SELECT 'products', 'product_id', count(product_id) - count(DISTINCT product_id) FROM products
    UNION ALL SELECT 'promotions', 'promo_id', count(promo_id) - count(DISTINCT promo_id) FROM promotions
    UNION ALL SELECT 'store_orders', 'order_id', count(order_id) - count(DISTINCT order_id) FROM store_orders
    UNION ALL SELECT 'order_items', 'order_item_id', count(order_item_id) - count(DISTINCT order_item_id)
        FROM order_items
    UNION ALL SELECT 'payments', 'payment_id', count(payment_id) - count(DISTINCT payment_id) FROM payments
    UNION ALL SELECT 'order_promotions', 'order_promo_id', count(order_promo_id) - count(DISTINCT order_promo_id)
        FROM order_promotions
    UNION ALL SELECT 'order_returns', 'return_id', count(return_id) - count(DISTINCT return_id) FROM order_returns
    UNION ALL SELECT 'return_items', 'return_item_id', count(return_item_id) - count(DISTINCT return_item_id)
        FROM return_items
    UNION ALL SELECT 'customers', 'email', count(email) - count(DISTINCT email) FROM customers
    UNION ALL SELECT 'categories', 'category_name', count(category_name) - count(DISTINCT category_name)
        FROM categories
    UNION ALL SELECT 'promotions', 'promo_code', count(promo_code) - count(DISTINCT promo_code) FROM promotions
    UNION ALL SELECT 'payments', 'order_id', count(order_id) - count(DISTINCT order_id) FROM payments
    UNION ALL SELECT 'order_promotions', 'order_id,promo_id', count(*) - count(DISTINCT (order_id, promo_id))
        FROM order_promotions WHERE order_id IS NOT NULL AND promo_id IS NOT NULL
) AS report(table_name, rule, violations)
