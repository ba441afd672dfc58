-- Orphan rows on each foreign key.
FROM (
    SELECT 'products', 'store_id', count(store_id) FROM products ANTI JOIN stores USING (store_id)
    UNION ALL SELECT 'products', 'category_id', count(category_id)
        FROM products ANTI JOIN categories USING (category_id)
    UNION ALL SELECT 'promotions', 'store_id', count(store_id) FROM promotions ANTI JOIN stores USING (store_id)
    UNION ALL SELECT 'store_orders', 'store_id', count(store_id) FROM store_orders ANTI JOIN stores USING (store_id)
    UNION ALL SELECT 'store_orders', 'customer_id', count(customer_id)
        FROM store_orders ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'order_items', 'order_id', count(order_id)
        FROM order_items ANTI JOIN store_orders USING (order_id)
    UNION ALL SELECT 'order_items', 'product_id', count(product_id)
        FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'payments', 'order_id', count(order_id) FROM payments ANTI JOIN store_orders USING (order_id)
    UNION ALL SELECT 'order_promotions', 'order_id', count(order_id)
        FROM order_promotions ANTI JOIN store_orders USING (order_id)
    UNION ALL SELECT 'order_promotions', 'promo_id', count(promo_id)
        FROM order_promotions ANTI JOIN promotions USING (promo_id)
    UNION ALL SELECT 'order_returns', 'order_id', count(order_id)
        FROM order_returns ANTI JOIN store_orders USING (order_id)
    UNION ALL SELECT 'order_returns', 'customer_id', count(customer_id)
        FROM order_returns ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'return_items', 'return_id', count(return_id)
        FROM return_items ANTI JOIN order_returns USING (return_id)
    UNION ALL SELECT 'return_items', 'order_item_id', count(order_item_id)
        FROM return_items ANTI JOIN order_items USING (order_item_id)
) AS report(table_name, rule, violations)
