-- The twenty profitable stores with at least twenty orders that earn the most margin per order.
SELECT store_id, store_name,
       count(DISTINCT order_id) AS orders,
       sum(line_total) AS total_revenue,
       sum(quantity * unit_cost) AS total_cost,
       sum(line_total) FILTER (unit_cost IS NOT NULL) - total_cost AS total_gross_margin,
       round((total_gross_margin / count(DISTINCT order_id))::DECIMAL(30, 9), 2) AS gross_margin_per_order,
       round((100 * total_gross_margin / nullif(total_revenue, 0))::DECIMAL(30, 9), 2) AS margin_pct
FROM (${live_lines})
JOIN (SELECT product_id, unit_cost FROM products) USING (product_id)
JOIN stores USING (store_id)
GROUP BY store_id, store_name
HAVING count(DISTINCT order_id) >= 20 AND total_gross_margin > 0
ORDER BY gross_margin_per_order DESC, store_id
LIMIT 20
