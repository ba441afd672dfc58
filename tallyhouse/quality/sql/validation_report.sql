-- One count for each validation check.
WITH orphans AS (${orphan_rows}), findings AS (
    SELECT count(*) FILTER (table_name = 'products') AS orphan_products_stores,
           count(*) FILTER (column_name = 'customer_id') AS orphan_orders_customers,
           count(*) FILTER (table_name = 'store_orders' AND column_name = 'store_id') AS orphan_orders_stores,
           count(*) FILTER (column_name = 'order_id') AS orphan_orderitems_orders,
           count(*) FILTER (column_name = 'product_id') AS orphan_orderitems_products,
           (SELECT count(*) FROM store_orders ANTI JOIN payments USING (order_id)) AS orders_without_payment,
           (SELECT count(*) - count(DISTINCT order_id) FROM payments) AS duplicate_payment_order_ids,
           (SELECT count(*) FROM order_returns header
            WHERE abs(refund_total - (SELECT coalesce(sum(refund_amount), 0) FROM return_items
                                      WHERE return_id = header.return_id)) > 0.01) AS refund_total_mismatches,
           (SELECT count(*) FILTER (refund_total > amount_paid) FROM order_returns JOIN payments USING (order_id))
               AS refunds_exceeding_amount_paid,
           (SELECT count(*) - count(DISTINCT email) FROM customers) AS duplicate_customer_emails
    FROM orphans
)
SELECT 'rows_' || table_name AS check_name, row_count AS result FROM (${table_row_counts})
UNION ALL
FROM (UNPIVOT findings ON COLUMNS(*))
