-- The twenty promotions that give away the largest share of their orders' subtotal.
SELECT promo_id, promo_code, promo_type,
       count(DISTINCT order_id) AS orders_using_promo,
       sum(discount_amount_applied) AS total_discount_given,
       sum(order_subtotal) AS subtotal_on_orders,
       round((100 * total_discount_given / nullif(subtotal_on_orders, 0))::DECIMAL(30, 9), 2) AS discount_to_revenue_pct
FROM order_promotions JOIN store_orders USING (order_id) JOIN promotions USING (promo_id)
WHERE order_status <> 'cancelled'
GROUP BY promo_id, promo_code, promo_type
ORDER BY discount_to_revenue_pct DESC NULLS LAST, promo_id
LIMIT 20
