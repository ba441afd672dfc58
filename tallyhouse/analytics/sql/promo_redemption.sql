-- The share of each promotion's qualifying live orders that used it.
WITH chances AS (
    SELECT promo_id, was_applied FROM (${eligible_promotions}) JOIN store_orders USING (order_id)
    WHERE order_status <> 'cancelled'
)
SELECT promo_id, store_id, count(was_applied) AS eligible_orders, count(*) FILTER (was_applied) AS redeemed_orders,
       round((100 * redeemed_orders / nullif(eligible_orders, 0))::DECIMAL(30, 9), 2) AS redemption_pct
FROM promotions LEFT JOIN chances USING (promo_id)
GROUP BY promo_id, store_id
