-- Units, revenue, cost and margin per product sold.
SELECT product_id, sum(quantity)::BIGINT AS units_sold, sum(line_total) AS revenue, sum(quantity * unit_cost) AS cost,
       revenue - cost AS gross_margin
FROM (${live_lines}) JOIN products USING (product_id)
GROUP BY product_id
