-- The prices paid for each product by month.
SELECT product_id, date_trunc('month', order_datetime)::DATE AS order_month, sum(quantity)::BIGINT AS units,
       min(unit_price_at_purchase) AS min_price, max(unit_price_at_purchase) AS max_price,
       round((sum(quantity * unit_price_at_purchase) / units)::DECIMAL(30, 9), 2) AS avg_price,
       lag(avg_price) OVER (PARTITION BY product_id ORDER BY order_month) AS previous_avg_price,
       avg_price - unit_price AS gap_to_list
FROM (${live_lines}) JOIN products USING (product_id)
WHERE quantity > 0 AND unit_price_at_purchase > 0
GROUP BY product_id, order_month, unit_price
