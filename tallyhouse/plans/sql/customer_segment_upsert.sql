-- The segment table after the checkouts are merged into it.
WITH counted AS (
    SELECT customer_id, count(*) AS orders, max(order_datetime) AS last_order_at, count(order_id) AS booked
    FROM (SELECT order_id, customer_id, order_datetime, order_status FROM store_orders
          UNION ALL BY NAME
          SELECT DISTINCT checkout_id, customer_id, order_datetime, order_status FROM checkouts)
    WHERE order_status <> 'cancelled' AND customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, counted.orders, last_order_at,
       if(counted.orders >= 6, 'Repeat', if(counted.orders >= 2, 'Occasional', 'One-Time')) AS customer_segment,
       earlier.customer_segment AS previous_segment,
       if(booked = 0, 'inserted', if(booked < counted.orders, 'updated', 'unchanged')) AS merge_action
FROM counted LEFT JOIN (${customer_segments}) earlier USING (customer_id)
