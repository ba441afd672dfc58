-- Stored values outside their column's vocabulary.
WITH stored(table_name, column_name, stray_value, words) AS (
    SELECT 'stores', 'plan_type', plan_type, ['Basic', 'Growth', 'Pro'] FROM stores
    UNION ALL SELECT 'stores', 'store_status', store_status, ['active', 'suspended', 'closed'] FROM stores
    UNION ALL SELECT 'store_orders', 'order_status', order_status,
        ['paid', 'shipped', 'delivered', 'cancelled'] FROM store_orders
    UNION ALL SELECT 'payments', 'payment_method', payment_method, ['card', 'wallet', 'bank_transfer'] FROM payments
    UNION ALL SELECT 'payments', 'payment_status', payment_status,
        ['succeeded', 'failed', 'refunded', 'partial_refund'] FROM payments
    UNION ALL SELECT 'promotions', 'promo_type', promo_type, ['percent', 'fixed', 'free_shipping'] FROM promotions
    UNION ALL SELECT 'promotions', 'promo_status', promo_status, ['active', 'expired', 'paused'] FROM promotions
    UNION ALL SELECT 'order_returns', 'return_status', return_status,
        ['requested', 'approved', 'rejected', 'received', 'refunded'] FROM order_returns
    UNION ALL SELECT 'order_returns', 'return_reason_group', return_reason_group,
        ['damaged', 'late', 'not_as_described', 'changed_mind'] FROM order_returns
)
SELECT table_name, column_name, stray_value, count(*) AS row_count,
       [word FOR word IN words IF lower(word) = lower(trim(stray_value, ' '))][1] AS suggestion
FROM stored
WHERE NOT list_contains(words, stray_value)
GROUP BY table_name, column_name, stray_value, words
