-- Accepted returns per product.
SELECT product_id, sum(return_quantity)::BIGINT AS units_returned, sum(refund_amount) AS refunds
FROM (${accepted_return_items})
WHERE product_id IS NOT NULL
GROUP BY product_id
