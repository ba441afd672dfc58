-- Each store's hourly checkouts once all have arrived.
SELECT store_id, date_trunc('hour', order_datetime) AS hour_start, count(*) AS checkout_count,
       count(*) FILTER (order_status = 'cancelled') AS cancelled,
       coalesce(sum(list_sum([line.quantity FOR line IN basket IF line.quantity > 0]))
                FILTER (order_status <> 'cancelled'), 0)::BIGINT AS units
FROM (SELECT DISTINCT * FROM checkouts)
WHERE received_at <= order_datetime + INTERVAL 72 HOUR
GROUP BY store_id, hour_start
