-- Each order's discount, split over its categories by revenue.
SELECT order_id, category_id, category_name, sum(line_total) AS cat_revenue, sum(quantity * unit_cost) AS cat_cost,
       total_discount * sum(line_total) / nullif(sum(sum(line_total)) OVER (PARTITION BY order_id), 0)
           AS allocated_promo_discount
FROM (${order_promo_usage})
JOIN order_items USING (order_id) JOIN products USING (product_id) JOIN categories USING (category_id)
GROUP BY order_id, category_id, category_name, total_discount
