-- Each live order's applied promotions.
SELECT order_id, customer_id, order_subtotal, order_total, promos_used, (promos_used > 0)::INT AS used_any_promo,
       total_discount
FROM store_orders placed,
LATERAL (SELECT count(*) AS promos_used, coalesce(sum(discount_amount_applied), 0) AS total_discount
         FROM order_promotions WHERE order_id = placed.order_id)
WHERE order_status <> 'cancelled'
