-- Each store's monthly contribution, and its change on the calendar month before.
WITH months AS (
    SELECT store_id, date_trunc('month', order_datetime)::DATE AS order_month, count(*) AS orders,
           sum(order_revenue) AS revenue, sum(order_cost) AS cost, sum(order_discounts) AS discounts,
           sum(order_refunds) AS refunds, revenue - cost - discounts - refunds AS net_contribution
    FROM (${order_contributions})
    GROUP BY store_id, order_month
)
SELECT this.*, this.net_contribution - previous.net_contribution AS change_on_previous
FROM months this
LEFT JOIN months previous
    ON previous.store_id = this.store_id AND previous.order_month + INTERVAL 1 MONTH = this.order_month
