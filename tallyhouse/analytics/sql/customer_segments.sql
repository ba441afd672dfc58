-- Each buying customer's segment by number of live orders.
SELECT customer_id, count(*) AS orders,
       if(count(*) >= 6, 'Repeat', if(count(*) >= 2, 'Occasional', 'One-Time')) AS customer_segment
FROM store_orders
WHERE order_status <> 'cancelled' AND customer_id IS NOT NULL
GROUP BY customer_id
