-- The share of each cohort that orders in each later month.
WITH placed AS (
    FROM store_orders WHERE order_status <> 'cancelled' AND customer_id IS NOT NULL
), firsts AS (
    SELECT customer_id, date_trunc('month', order_datetime)::DATE AS cohort_month,
           order_id IN (SELECT order_id FROM order_promotions) AS first_used_promo
    FROM placed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_datetime, order_id) = 1
), members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month, first_used_promo) AS cohort_size FROM firsts
)
SELECT cohort_month, first_used_promo, date_diff('month', cohort_month, order_datetime::DATE)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM placed JOIN members USING (customer_id)
GROUP BY cohort_month, first_used_promo, months_since, cohort_size
