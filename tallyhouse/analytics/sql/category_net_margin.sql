-- Each category's margin after cost, discounts and refunds.
WITH sold AS (
    SELECT category_id, category_name, sum(cat_revenue) AS gross_revenue, sum(cat_cost) AS total_cost,
           fsum(allocated_promo_discount)::DECIMAL(30, 7) AS discounts
    FROM (${allocate_discounts})
    GROUP BY ALL
), netted AS (
    SELECT sold.*, ifnull(category_total, 0) AS refunds, gross_revenue - total_cost - discounts - refunds AS net,
           (100 * net / nullif(gross_revenue, 0))::DECIMAL(30, 11) AS net_pct
    FROM sold LEFT JOIN (SELECT DISTINCT category_id, category_total FROM (${category_refunds})) USING (category_id)
)
SELECT category_id, category_name, gross_revenue, total_cost, round(discounts, 2) AS promo_discounts_allocated, refunds,
       round(net, 2) AS net_contribution_margin, round(net_pct, 2) AS net_margin_pct,
       if(net_pct < 30, 'At Risk', 'Healthy') AS margin_status
FROM netted
