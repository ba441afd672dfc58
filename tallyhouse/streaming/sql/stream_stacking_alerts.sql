-- The alerts that stand once all applied promotions have arrived.
SELECT order_id, store_id, order_subtotal, promos_used, total_discount, max(applied_datetime) AS last_applied_at
FROM (${stacked_promo_orders}) JOIN order_promotions USING (order_id)
GROUP BY ALL
