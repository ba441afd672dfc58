-- Products in classes A, B and C by cumulative revenue.
SELECT product_id, revenue, row_number() OVER best_first AS "position", sum(revenue) OVER best_first AS cumulative_revenue,
       CASE WHEN 100 * (cumulative_revenue - revenue) < 80 * sum(revenue) OVER () THEN 'A'
            WHEN 100 * (cumulative_revenue - revenue) < 95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS revenue_class
FROM (${product_sales})
WHERE revenue > 0
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
