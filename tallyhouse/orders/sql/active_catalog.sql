-- Each store's active products, numbered.
SELECT product_id, store_id, unit_price, row_number() OVER (PARTITION BY store_id ORDER BY product_id) AS "position",
       count(*) OVER (PARTITION BY store_id) AS catalog_size, catalog_size >= 5 AS meets_minimum
FROM products
WHERE is_active = 1
