-- Each order with each promotion that it qualified for.
SELECT order_id, promo_id, store_id,
       EXISTS (FROM order_promotions WHERE order_id = placed.order_id AND promo_id = offer.promo_id) AS was_applied
FROM store_orders placed JOIN promotions offer USING (store_id)
WHERE min_spend <= order_subtotal AND order_datetime BETWEEN start_date::TIMESTAMP AND end_date::TIMESTAMP
