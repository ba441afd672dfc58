-- Customers ranked by what they contributed.
SELECT customer_id, count(*) AS orders, min(order_datetime) AS first_order_at, max(order_datetime) AS last_order_at,
       sum(order_revenue) AS revenue,
       sum(order_revenue - order_cost - order_discounts - order_refunds) AS net_contribution,
       row_number() OVER (ORDER BY net_contribution DESC, customer_id) AS value_rank,
       (1 + 10 * (value_rank - 1) // count(*) OVER ())::INT AS value_decile
FROM (${order_contributions})
WHERE customer_id IS NOT NULL
GROUP BY customer_id
