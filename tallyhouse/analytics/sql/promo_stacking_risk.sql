-- How many orders stack too deeply, and by how much.
SELECT count(*) AS high_risk_orders,
       round(avg(total_discount)::DECIMAL(30, 9), 2) AS avg_discount_amount,
       round((100 * avg(total_discount / order_subtotal) FILTER (order_subtotal <> 0))::DECIMAL(30, 9), 2)
           AS avg_discount_pct
FROM (${stacked_promo_orders})
