-- Accepted refunds per category and reason.
SELECT category_id, coalesce(return_reason_group, 'unknown') AS reason, category_name,
       count(DISTINCT return_id) AS return_count, sum(return_quantity)::BIGINT AS units_returned,
       coalesce(sum(refund_amount), 0) AS refunds,
       sum(refunds) OVER (PARTITION BY category_id) AS category_total,
       round((100 * refunds / nullif(category_total, 0))::DECIMAL(30, 9), 2) AS share_pct
FROM (${accepted_return_items}) JOIN products USING (product_id) JOIN categories USING (category_id)
GROUP BY category_id, reason, category_name
