-- Live orders whose several promotions exceed 30% of the subtotal.
SELECT order_id, store_id, order_subtotal, count(*) AS promos_used, sum(discount_amount_applied) AS total_discount,
       round((100 * total_discount / nullif(order_subtotal, 0))::DECIMAL(30, 9), 2) AS discount_pct,
       array_to_string(list_sort(list(DISTINCT promo_id)), ',') AS promo_ids
FROM store_orders JOIN order_promotions USING (order_id)
WHERE order_status <> 'cancelled'
GROUP BY order_id, store_id, order_subtotal
HAVING promos_used > 1 AND 10 * total_discount > 3 * order_subtotal
