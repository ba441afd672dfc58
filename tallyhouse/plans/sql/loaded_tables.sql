-- The rows of each table that a load accepts, as a list of named subqueries.
readable_dates AS (
    SELECT day
    FROM (SELECT signup_date AS day FROM stores UNION SELECT created_date FROM products)
    WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(day AS DATE) >= DATE '0001-01-01'
), loaded_stores AS (
    FROM stores WHERE store_name IS NOT NULL AND signup_date IN (FROM readable_dates)
), loaded_customers AS (
    FROM (${conform_customers})
    WHERE COLUMNS(* EXCLUDE (customer_city, customer_country)) IS NOT NULL
    QUALIFY customer_id = min(customer_id) OVER (PARTITION BY email)
), loaded_categories AS (
    FROM categories QUALIFY category_id = min(category_id) OVER (PARTITION BY category_name)
), loaded_products AS (
    FROM products SEMI JOIN loaded_stores USING (store_id) SEMI JOIN loaded_categories USING (category_id)
    WHERE product_name IS NOT NULL AND unit_price >= 0 AND unit_cost >= 0 AND is_active IN (0, 1)
      AND created_date IN (FROM readable_dates)
), loaded_promotions AS (
    FROM promotions SEMI JOIN loaded_stores USING (store_id)
    WHERE promo_value >= 0 AND min_spend >= 0
    QUALIFY promo_id = min(promo_id) OVER (PARTITION BY promo_code)
), loaded_store_orders AS (
    FROM store_orders SEMI JOIN loaded_stores USING (store_id) SEMI JOIN loaded_customers USING (customer_id)
    WHERE order_status IS NOT NULL AND least(shipping_fee, tax_amount, order_subtotal, discount_total, order_total) >= 0
), loaded_order_items AS (
    FROM order_items SEMI JOIN loaded_store_orders USING (order_id) SEMI JOIN loaded_products USING (product_id)
    WHERE quantity > 0 AND line_discount >= 0 AND least(unit_price_at_purchase, line_subtotal, line_total) >= 0
), loaded_payments AS (
    FROM (SELECT DISTINCT * FROM payments) SEMI JOIN loaded_store_orders USING (order_id)
    WHERE amount_paid >= 0 AND currency IS NOT NULL
    QUALIFY payment_id = min(payment_id) OVER (PARTITION BY order_id)
), loaded_order_promotions AS (
    FROM order_promotions SEMI JOIN loaded_store_orders USING (order_id) SEMI JOIN loaded_promotions USING (promo_id)
    WHERE discount_amount_applied >= 0
    QUALIFY order_promo_id = min(order_promo_id) OVER (PARTITION BY order_id, promo_id)
), loaded_order_returns AS (
    FROM order_returns SEMI JOIN loaded_store_orders USING (order_id) SEMI JOIN loaded_customers USING (customer_id)
    WHERE return_reason_group IS NOT NULL AND refund_total >= 0
), loaded_return_items AS (
    FROM (SELECT DISTINCT * FROM return_items)
    SEMI JOIN loaded_order_returns USING (return_id) SEMI JOIN loaded_order_items USING (order_item_id)
    WHERE return_quantity > 0 AND refund_amount >= 0
)
