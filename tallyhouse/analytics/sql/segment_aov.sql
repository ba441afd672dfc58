-- Order value and promotion use per customer segment.
SELECT customer_segment, count(DISTINCT customer_id) AS customers, count(*) AS orders,
       round(avg(order_total)::DECIMAL(30, 9), 2) AS avg_order_value,
       round(avg(promos_used)::DECIMAL(30, 9), 2) AS avg_promos_per_order,
       round(avg(100 * used_any_promo)::DECIMAL(30, 9), 2) AS pct_orders_with_promo
FROM (${order_promo_usage}) JOIN (${customer_segments}) USING (customer_id)
GROUP BY customer_segment
