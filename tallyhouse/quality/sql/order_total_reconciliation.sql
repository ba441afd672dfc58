-- Stored order amounts that are more than a cent off what they should be.
WITH compared AS (
    SELECT order_id, 'order_subtotal' AS column_name, order_subtotal AS stored_amount,
           (SELECT coalesce(sum(line_subtotal), 0) FROM order_items WHERE order_id = placed.order_id) AS expected_amount
    FROM store_orders placed
    UNION ALL
    SELECT order_id, 'discount_total', discount_total,
           (SELECT coalesce(sum(discount_amount_applied), 0) FROM order_promotions WHERE order_id = placed.order_id)
    FROM store_orders placed
    UNION ALL
    SELECT order_id, 'order_total', order_total, greatest(0, order_subtotal + shipping_fee + tax_amount - discount_total)
    FROM store_orders
)
SELECT *, stored_amount - expected_amount AS gap FROM compared WHERE abs(gap) > 0.01
