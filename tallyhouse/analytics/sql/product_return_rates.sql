-- The twenty products with at least thirty units sold that come back most often.
SELECT product_id, product_name, units_sold, ifnull(back.units_returned, 0) AS units_returned,
       round((100 * ifnull(back.units_returned, 0) / units_sold)::DECIMAL(30, 9), 2) AS return_rate_pct,
       gross_margin AS gross_margin_before_refunds, ifnull(refunds, 0) AS total_refunds,
       gross_margin - total_refunds AS net_margin_after_refunds
FROM products JOIN (${product_sales}) USING (product_id) LEFT JOIN (${product_returns}) back USING (product_id)
WHERE units_sold >= 30
ORDER BY return_rate_pct DESC, product_id
LIMIT 20
