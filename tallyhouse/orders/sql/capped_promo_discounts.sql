-- What each promotion takes off each checkout.
WITH taken AS (
    SELECT checkout_id, promo_id, order_datetime, greatest(0, order_subtotal + shipping_fee) AS cap,
           round(greatest(0, CASE promo_type WHEN 'percent' THEN order_subtotal * promo_value * 0.01
                                             WHEN 'fixed' THEN promo_value ELSE shipping_fee END), 2) AS uncapped_discount
    FROM (${bookable_checkouts}) JOIN promotions USING (store_id)
    WHERE min_spend <= order_subtotal AND order_datetime BETWEEN start_date::TIMESTAMP AND end_date::TIMESTAMP
    QUALIFY row_number() OVER (PARTITION BY checkout_id ORDER BY promo_id) <= least(promo_slots, 3)
)
SELECT checkout_id, promo_id, uncapped_discount,
       if(claimed > cap, round((uncapped_discount * cap / claimed)::DECIMAL(30, 9), 2), uncapped_discount)
           AS discount_amount_applied,
       order_datetime AS applied_datetime
FROM (SELECT *, sum(uncapped_discount) OVER (PARTITION BY checkout_id) AS claimed FROM taken)
