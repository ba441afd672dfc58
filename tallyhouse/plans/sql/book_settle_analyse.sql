-- Outcomes, checks and report headlines of the tables after booking and settlement.
WITH booked AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY received_at, checkout_id) AS arrival,
           arrival + (SELECT coalesce(max(order_id), 0) FROM store_orders) AS order_id
    FROM (SELECT DISTINCT * EXCLUDE (basket) FROM checkouts) JOIN (${checkout_booking}) USING (checkout_id)
), ids AS (
    SELECT checkout_id, order_id, arrival FROM booked
), all_orders AS (
    FROM store_orders UNION ALL BY NAME
    SELECT order_id, store_id, customer_id, order_datetime, order_status, shipping_fee, tax_amount, order_subtotal,
           discount_total, order_total
    FROM booked
), all_items AS (
    FROM order_items UNION ALL BY NAME
    SELECT row_number() OVER (ORDER BY arrival, line_no) + (SELECT coalesce(max(order_item_id), 0) FROM order_items)
               AS order_item_id,
           order_id, product_id, quantity, unit_price_at_purchase, line_subtotal, line_discount, line_total
    FROM (${price_lines}) JOIN ids USING (checkout_id)
), all_payments AS (
    FROM payments UNION ALL BY NAME
    SELECT arrival + (SELECT coalesce(max(payment_id), 0) FROM payments) AS payment_id, * EXCLUDE (checkout_id, arrival)
    FROM (${settle_payments}) JOIN ids USING (checkout_id)
), all_promotions AS (
    FROM order_promotions UNION ALL BY NAME
    SELECT row_number() OVER (ORDER BY arrival, promo_id) + (SELECT coalesce(max(order_promo_id), 0) FROM order_promotions)
               AS order_promo_id,
           order_id, promo_id, discount_amount_applied, applied_datetime
    FROM (${capped_promo_discounts}) JOIN ids USING (checkout_id)
), stored_returns AS (FROM order_returns), stored_items AS (FROM return_items)
FROM (
    WITH store_orders AS (FROM all_orders), order_items AS (FROM all_items), payments AS (FROM all_payments),
         order_promotions AS (FROM all_promotions), settlement AS MATERIALIZED (${refund_settlement})
    FROM (
        WITH order_returns AS (
            SELECT stored_returns.* EXCLUDE (refund_total), settlement.refund_total
            FROM stored_returns JOIN settlement USING (return_id)
        ), return_items AS (
            SELECT DISTINCT item.* EXCLUDE (refund_amount),
                   coalesce(refund_amount, if(outcome = 'settled', greatest(0, return_quantity * unit_price_at_purchase), NULL))
                       AS refund_amount
            FROM stored_items item LEFT JOIN settlement USING (return_id) LEFT JOIN order_items USING (order_item_id)
        )
        SELECT 'book' AS stage, 'booked' AS name, 1 AS "position", NULL::TEXT AS subject, count(*)::DECIMAL(18, 2) AS result
        FROM booked
        UNION ALL
        SELECT 'book', 'rejected', 1, NULL, count(DISTINCT checkout_id) FROM checkouts ANTI JOIN booked USING (checkout_id)
        UNION ALL
        SELECT 'settle', outcome, 1, NULL, count(return_id)
        FROM (VALUES ('settled'), ('held'), ('untouched')) outcomes(outcome) LEFT JOIN settlement USING (outcome)
        GROUP BY outcome
        UNION ALL
        SELECT 'validate', check_name, 1, NULL, result FROM (${validation_report})
        UNION ALL
        SELECT 'analyse', * FROM (${analysis_report_pack})
    )
)
