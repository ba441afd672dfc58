-- Every account's survivor, and its trade before and after the merge.
WITH accounts AS (
    SELECT customer_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_key,
           (SELECT count(*) FROM store_orders WHERE store_orders.customer_id = customers.customer_id) AS orders_before,
           (SELECT count(*) FROM order_returns WHERE order_returns.customer_id = customers.customer_id) AS returns_before
    FROM customers
), merged AS (
    SELECT *, if(email_key <> '', min(customer_id) OVER (PARTITION BY email_key), customer_id) AS surviving_id FROM accounts
)
SELECT customer_id, surviving_id, orders_before, returns_before,
       if(customer_id = surviving_id, sum(orders_before) OVER together, 0)::BIGINT AS orders_after,
       if(customer_id = surviving_id, sum(returns_before) OVER together, 0)::BIGINT AS returns_after
FROM merged WINDOW together AS (PARTITION BY surviving_id)
