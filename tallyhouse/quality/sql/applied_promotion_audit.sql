-- Applied promotions that break a rule.
SELECT order_promo_id, order_id, promo_id,
       CASE WHEN placed.store_id IS NULL THEN 'unknown_order'
            WHEN offer.store_id IS NULL THEN 'unknown_promotion'
            WHEN row_number() OVER (PARTITION BY order_id, promo_id ORDER BY order_promo_id) > 1 THEN 'applied_twice'
            WHEN placed.store_id <> offer.store_id THEN 'other_store'
            WHEN order_datetime NOT BETWEEN start_date::TIMESTAMP AND end_date::TIMESTAMP THEN 'outside_dates'
            WHEN order_subtotal < min_spend THEN 'below_min_spend'
            WHEN row_number() OVER (PARTITION BY order_id ORDER BY order_promo_id) > 3 THEN 'over_stack_limit'
       END AS problem,
       discount_amount_applied
FROM order_promotions LEFT JOIN store_orders placed USING (order_id) LEFT JOIN promotions offer USING (promo_id)
QUALIFY problem IS NOT NULL
