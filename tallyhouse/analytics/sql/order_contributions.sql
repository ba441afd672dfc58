-- Each live order's revenue, cost, discounts and refunds.
SELECT order_id, store_id, customer_id, order_datetime,
       (SELECT coalesce(sum(line_total), 0) FROM order_items WHERE order_id = placed.order_id) AS order_revenue,
       (SELECT coalesce(sum(quantity * unit_cost), 0) FROM order_items JOIN products USING (product_id)
        WHERE order_id = placed.order_id) AS order_cost,
       (SELECT coalesce(sum(discount_amount_applied), 0) FROM order_promotions
        WHERE order_id = placed.order_id) AS order_discounts,
       (SELECT coalesce(sum(refund_amount), 0) FROM (${accepted_return_items})
        WHERE order_id = placed.order_id) AS order_refunds
FROM store_orders placed
WHERE order_status <> 'cancelled'
