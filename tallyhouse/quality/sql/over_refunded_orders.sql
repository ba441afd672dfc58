-- Orders whose accepted returns refund more than was paid.
WITH accepted AS (
    SELECT *, sum(refund_total) OVER (PARTITION BY order_id ORDER BY return_request_date, return_id) AS so_far,
           (SELECT coalesce(sum(amount_paid), 0) FROM (SELECT DISTINCT * FROM payments)
            WHERE order_id = header.order_id) AS paid
    FROM order_returns header
    WHERE return_status IN ('approved', 'received', 'refunded')
)
SELECT order_id, count(*) AS return_count, sum(refund_total) AS refunded, paid, refunded - paid AS excess,
       first(return_id ORDER BY return_request_date, return_id) FILTER (so_far > paid) AS first_excess_return_id
FROM accepted
GROUP BY order_id, paid
HAVING refunded > paid
