-- Rows that break each range rule.
FROM (
    SELECT 'products', 'unit_price', count(*) FROM products WHERE unit_price < 0
    UNION ALL SELECT 'products', 'unit_cost', count(*) FROM products WHERE unit_cost < 0
    UNION ALL SELECT 'promotions', 'promo_value', count(*) FROM promotions WHERE promo_value < 0
    UNION ALL SELECT 'promotions', 'min_spend', count(*) FROM promotions WHERE min_spend < 0
    UNION ALL SELECT 'store_orders', 'shipping_fee', count(*) FROM store_orders WHERE shipping_fee < 0
    UNION ALL SELECT 'store_orders', 'tax_amount', count(*) FROM store_orders WHERE tax_amount < 0
    UNION ALL SELECT 'store_orders', 'order_subtotal', count(*) FROM store_orders WHERE order_subtotal < 0
    UNION ALL SELECT 'store_orders', 'discount_total', count(*) FROM store_orders WHERE discount_total < 0
    UNION ALL SELECT 'store_orders', 'order_total', count(*) FROM store_orders WHERE order_total < 0
    UNION ALL SELECT 'order_items', 'quantity', count(*) FROM order_items WHERE quantity < 1
    UNION ALL SELECT 'order_items', 'unit_price_at_purchase', count(*)
        FROM order_items WHERE unit_price_at_purchase < 0
    UNION ALL SELECT 'order_items', 'line_subtotal', count(*) FROM order_items WHERE line_subtotal < 0
    UNION ALL SELECT 'order_items', 'line_discount', count(*) FROM order_items WHERE line_discount < 0
    UNION ALL SELECT 'order_items', 'line_total', count(*) FROM order_items WHERE line_total < 0
    UNION ALL SELECT 'payments', 'amount_paid', count(*) FROM payments WHERE amount_paid < 0
    UNION ALL SELECT 'order_promotions', 'discount_amount_applied', count(*)
        FROM order_promotions WHERE discount_amount_applied < 0
    UNION ALL SELECT 'order_returns', 'refund_total', count(*) FROM order_returns WHERE refund_total < 0
    UNION ALL SELECT 'return_items', 'return_quantity', count(*) FROM return_items WHERE return_quantity < 1
    UNION ALL SELECT 'return_items', 'refund_amount', count(*) FROM return_items WHERE refund_amount < 0
) AS report(table_name, rule, violations)
