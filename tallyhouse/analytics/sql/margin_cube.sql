-- Orders, revenue and margin by plan, category and quarter, with every subtotal.
WITH sold AS (
    SELECT order_id, quantity, line_total, unit_cost, plan_type AS plan, category_name AS category,
           year(order_datetime) || '-Q' || quarter(order_datetime) AS period
    FROM (${live_lines})
    JOIN stores USING (store_id) JOIN products USING (product_id) JOIN categories USING (category_id)
)
SELECT grouping(plan, category, period)::INT AS rollup_level, coalesce(plan, '(all)') AS plan_type,
       coalesce(category, '(all)') AS category_name, coalesce(period, '(all)') AS order_quarter,
       count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units, sum(line_total) AS revenue,
       sum(line_total - quantity * unit_cost) AS gross_margin
FROM sold
GROUP BY CUBE (plan, category, period)
HAVING count(*) > 0
