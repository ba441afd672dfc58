-- Pairs of a store's promotions that share a day, and the orders that used both.
WITH stacked AS (
    SELECT a.promo_id AS promo_a, b.promo_id AS promo_b, count(DISTINCT order_id) AS together,
           count(DISTINCT order_id) FILTER (10 * total_discount > 3 * order_subtotal) AS risky
    FROM (${order_promo_usage}) JOIN order_promotions a USING (order_id) JOIN order_promotions b USING (order_id)
    GROUP BY ALL
), pairs AS (
    SELECT a.promo_id AS promo_a, b.promo_id AS promo_b, store_id,
           greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end
    FROM promotions a JOIN promotions b USING (store_id)
    WHERE promo_a < promo_b AND overlap_start <= overlap_end
)
SELECT pairs.*, coalesce(together, 0) AS orders_with_both, coalesce(risky, 0) AS high_risk_orders
FROM pairs LEFT JOIN stacked USING (promo_a, promo_b)
