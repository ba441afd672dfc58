-- Order and line ids for the checkouts, in order of arrival.
WITH counted AS (
    SELECT *, row_number() OVER arrival AS orders_so_far, sum(items) OVER arrival AS items_so_far
    FROM (SELECT DISTINCT checkout_id, received_at, coalesce(len(basket), 0) AS items FROM checkouts)
    WINDOW arrival AS (ORDER BY received_at, checkout_id)
), numbered AS (
    SELECT *, orders_so_far + (SELECT coalesce(max(order_id), 0) FROM store_orders) AS order_id,
           if(items > 0, items_so_far + (SELECT coalesce(max(order_item_id), 0) FROM order_items), NULL)::BIGINT
               AS last_item_id
    FROM counted
)
SELECT checkout_id, order_id, last_item_id - items + 1 AS first_item_id, last_item_id FROM numbered
