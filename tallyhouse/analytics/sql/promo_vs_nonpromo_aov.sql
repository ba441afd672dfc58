-- Order value with and without a promotion.
SELECT used_any_promo, count(*) AS orders, round(avg(order_total)::DECIMAL(30, 9), 2) AS avg_order_value
FROM (${order_promo_usage})
GROUP BY used_any_promo
