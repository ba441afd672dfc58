-- What becomes of each table's rows when the history is appended in three deliveries.
WITH periods(delivery, since, until) AS (
    VALUES (1, '-infinity'::DATE, DATE '2025-11-01'), (2, DATE '2025-11-01', DATE '2025-12-01'),
           (3, DATE '2025-12-01', 'infinity'::DATE)
), readable AS (
    SELECT day, delivery
    FROM (SELECT signup_date AS day FROM stores UNION SELECT signup_date FROM customers
          UNION SELECT created_date FROM products)
    JOIN periods ON try_cast(day AS DATE) >= since AND try_cast(day AS DATE) < until
    WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND day NOT LIKE '0000%'
),
due_stores AS (SELECT stores.*, day, coalesce(delivery, 1) AS delivery FROM stores LEFT JOIN readable ON day = signup_date),
due_customers AS (
    SELECT customers.*, day, coalesce(delivery, 1) AS delivery FROM customers LEFT JOIN readable ON day = signup_date
),
due_categories AS (SELECT *, 1 AS delivery FROM categories),
due_products AS (
    SELECT products.*, day, coalesce(delivery, 1) AS delivery FROM products LEFT JOIN readable ON day = created_date
),
due_promotions AS (FROM promotions JOIN periods ON start_date >= since AND start_date < until),
due_orders AS (FROM store_orders JOIN periods ON order_datetime >= since AND order_datetime < until),
due_lines AS (
    SELECT order_items.*, coalesce(delivery, 1) AS delivery FROM order_items LEFT JOIN due_orders USING (order_id)
),
due_payments AS (FROM payments JOIN periods ON payment_datetime >= since AND payment_datetime < until),
due_applied AS (FROM order_promotions JOIN periods ON applied_datetime >= since AND applied_datetime < until),
due_returns AS (FROM order_returns JOIN periods ON return_request_date >= since AND return_request_date < until),
due_items AS (
    SELECT return_items.*, coalesce(delivery, 1) AS delivery FROM return_items LEFT JOIN due_returns USING (return_id)
),
kept_stores AS (FROM due_stores WHERE store_name IS NOT NULL AND day IS NOT NULL),
kept_customers AS (
    FROM due_customers WHERE first_name || last_name || email || day IS NOT NULL AND marketing_opt_in IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY left(email, 120) ORDER BY delivery, customer_id) = 1
),
kept_categories AS (FROM due_categories QUALIFY category_id = min(category_id) OVER (PARTITION BY category_name)),
kept_products AS (
    FROM due_products own
    SEMI JOIN kept_stores s ON s.store_id = own.store_id AND s.delivery <= own.delivery
    SEMI JOIN kept_categories USING (category_id)
    WHERE product_name || own.day IS NOT NULL AND unit_price >= 0 AND unit_cost >= 0 AND is_active IN (0, 1)
),
kept_promotions AS (
    FROM due_promotions own SEMI JOIN kept_stores s ON s.store_id = own.store_id AND s.delivery <= own.delivery
    WHERE promo_value >= 0 AND min_spend >= 0
    QUALIFY row_number() OVER (PARTITION BY promo_code ORDER BY delivery, promo_id) = 1
),
kept_orders AS (
    FROM due_orders own
    SEMI JOIN kept_stores s ON s.store_id = own.store_id AND s.delivery <= own.delivery
    SEMI JOIN kept_customers c ON c.customer_id = own.customer_id AND c.delivery <= own.delivery
    WHERE order_status IS NOT NULL AND least(shipping_fee, tax_amount, order_subtotal, discount_total, order_total) >= 0
),
kept_lines AS (
    FROM due_lines own
    SEMI JOIN kept_orders o ON o.order_id = own.order_id AND o.delivery <= own.delivery
    SEMI JOIN kept_products p ON p.product_id = own.product_id AND p.delivery <= own.delivery
    WHERE quantity > 0 AND line_discount >= 0 AND least(unit_price_at_purchase, line_subtotal, line_total) >= 0
),
kept_payments AS (
    FROM due_payments own SEMI JOIN kept_orders o ON o.order_id = own.order_id AND o.delivery <= own.delivery
    WHERE amount_paid >= 0 AND currency IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery, payment_id) = 1
),
kept_applied AS (
    FROM due_applied own
    SEMI JOIN kept_orders o ON o.order_id = own.order_id AND o.delivery <= own.delivery
    SEMI JOIN kept_promotions p ON p.promo_id = own.promo_id AND p.delivery <= own.delivery
    WHERE discount_amount_applied >= 0
    QUALIFY row_number() OVER (PARTITION BY order_id, promo_id ORDER BY delivery, order_promo_id) = 1
),
kept_returns AS (
    FROM due_returns own
    SEMI JOIN kept_orders o ON o.order_id = own.order_id AND o.delivery <= own.delivery
    SEMI JOIN kept_customers c ON c.customer_id = own.customer_id AND c.delivery <= own.delivery
    WHERE return_reason_group IS NOT NULL AND refund_total >= 0
),
kept_items AS (
    FROM due_items own
    SEMI JOIN kept_returns r ON r.return_id = own.return_id AND r.delivery <= own.delivery
    SEMI JOIN kept_lines l ON l.order_item_id = own.order_item_id AND l.delivery <= own.delivery
    WHERE return_quantity > 0 AND refund_amount >= 0
),
arrivals(table_name, delivery, id, kept) AS (
    SELECT 'stores', delivery, store_id, store_id IN (SELECT store_id FROM kept_stores) FROM due_stores
    UNION ALL SELECT 'customers', delivery, customer_id, customer_id IN (SELECT customer_id FROM kept_customers)
        FROM due_customers
    UNION ALL SELECT 'categories', delivery, category_id, category_id IN (SELECT category_id FROM kept_categories)
        FROM due_categories
    UNION ALL SELECT 'products', delivery, product_id, product_id IN (SELECT product_id FROM kept_products)
        FROM due_products
    UNION ALL SELECT 'promotions', delivery, promo_id, promo_id IN (SELECT promo_id FROM kept_promotions)
        FROM due_promotions
    UNION ALL SELECT 'store_orders', delivery, order_id, order_id IN (SELECT order_id FROM kept_orders) FROM due_orders
    UNION ALL SELECT 'order_items', delivery, order_item_id, order_item_id IN (SELECT order_item_id FROM kept_lines)
        FROM due_lines
    UNION ALL SELECT 'payments', delivery, payment_id, payment_id IN (SELECT payment_id FROM kept_payments)
        FROM due_payments
    UNION ALL SELECT 'order_promotions', delivery, order_promo_id,
        order_promo_id IN (SELECT order_promo_id FROM kept_applied) FROM due_applied
    UNION ALL SELECT 'order_returns', delivery, return_id, return_id IN (SELECT return_id FROM kept_returns)
        FROM due_returns
    UNION ALL SELECT 'return_items', delivery, return_item_id, return_item_id IN (SELECT return_item_id FROM kept_items)
        FROM due_items
)
SELECT delivery, table_name, count(id) AS rows_read, count(id) - count(DISTINCT id) AS repeated_rows,
       count(DISTINCT id) FILTER (NOT kept) AS rejected_rows, count(DISTINCT id) FILTER (kept) AS appended_rows,
       coalesce(sum(DISTINCT id) FILTER (kept), 0)::DECIMAL(38, 0) AS appended_id_sum,
       sum(count(DISTINCT id) FILTER (kept)) OVER (PARTITION BY table_name ORDER BY delivery)::BIGINT AS stored_rows
FROM (SELECT table_name, unnest([1, 2, 3]) AS delivery FROM (${table_row_counts}))
LEFT JOIN arrivals USING (table_name, delivery)
GROUP BY delivery, table_name
