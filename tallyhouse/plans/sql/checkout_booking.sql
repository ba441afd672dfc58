-- The amounts of each booked checkout.
SELECT checkout_id, order_subtotal, round(greatest(0, order_subtotal * tax_rate), 2) AS tax_amount,
       coalesce(applied, 0)::INT AS promos_applied, coalesce(discount, 0) AS discount_total,
       greatest(0, order_subtotal + shipping_fee + tax_amount - discount_total) AS order_total,
       if(gateway_status = 'failed' OR (order_status = 'cancelled' AND voided), 0, order_total) AS amount_paid
FROM (${bookable_checkouts})
LEFT JOIN (SELECT checkout_id, count(*) AS applied, sum(discount_amount_applied) AS discount
           FROM (${capped_promo_discounts}) GROUP BY checkout_id) USING (checkout_id)
