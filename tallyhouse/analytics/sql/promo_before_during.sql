-- A store's trade during each promotion and in as many days before it.
WITH trade AS (
    SELECT promo_id, offer.store_id, order_subtotal, order_datetime >= start_date AS is_during
    FROM promotions offer
    LEFT JOIN (FROM store_orders WHERE order_status <> 'cancelled') placed
        ON placed.store_id = offer.store_id
        AND order_datetime >= start_date - (end_date - start_date)::INT AND order_datetime < end_date
    WHERE end_date > start_date
)
SELECT promo_id, store_id, count(*) FILTER (NOT is_during) AS orders_before, count(*) FILTER (is_during) AS orders_during,
       coalesce(sum(order_subtotal) FILTER (NOT is_during), 0) AS subtotal_before,
       coalesce(sum(order_subtotal) FILTER (is_during), 0) AS subtotal_during,
       round((100 * (subtotal_during - subtotal_before) / nullif(subtotal_before, 0))::DECIMAL(30, 9), 2) AS change_pct
FROM trade
GROUP BY promo_id, store_id
