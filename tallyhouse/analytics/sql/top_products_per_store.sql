-- Each store's three products with the most margin.
WITH earned AS (
    SELECT line.store_id, product_id, sum(quantity)::BIGINT AS units_sold,
           sum(line_total - quantity * unit_cost) AS gross_margin,
           sum(gross_margin) OVER (PARTITION BY line.store_id) AS store_total
    FROM (${live_lines}) line JOIN products USING (product_id)
    WHERE unit_cost IS NOT NULL
    GROUP BY line.store_id, product_id
)
SELECT store_id, (row_number() OVER (PARTITION BY store_id ORDER BY gross_margin DESC, product_id))::INT AS "position",
       product_id, units_sold, gross_margin,
       round((100 * gross_margin / if(store_total > 0, store_total, NULL))::DECIMAL(30, 9), 2) AS margin_share_pct
FROM earned
QUALIFY "position" <= 3
