-- The position, subject and key figure of every row of the six reports.
SELECT 'store_margin' AS report, (row_number() OVER (ORDER BY gross_margin_per_order DESC, store_id))::INT AS "position",
       store_id::TEXT AS subject, gross_margin_per_order AS headline
FROM (${store_margin})
UNION ALL
SELECT 'segment_aov',
       (row_number() OVER (ORDER BY list_position(['One-Time', 'Occasional', 'Repeat'], customer_segment)))::INT,
       customer_segment, avg_order_value
FROM (${segment_aov})
UNION ALL
SELECT 'promo_discount_ratio', (row_number() OVER (ORDER BY discount_to_revenue_pct DESC NULLS LAST, promo_id))::INT,
       promo_id::TEXT, discount_to_revenue_pct
FROM (${promo_discount_ratio})
UNION ALL
SELECT 'promo_stacking_risk', 1, 'all', avg_discount_pct FROM (${promo_stacking_risk})
UNION ALL
SELECT 'product_return_rates', (row_number() OVER (ORDER BY return_rate_pct DESC, product_id))::INT,
       product_id::TEXT, return_rate_pct
FROM (${product_return_rates})
UNION ALL
SELECT 'category_net_margin', (row_number() OVER (ORDER BY net_margin_pct NULLS FIRST, category_id))::INT,
       category_id::TEXT, net_margin_pct
FROM (${category_net_margin})
