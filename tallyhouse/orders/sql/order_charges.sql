-- Each checkout's subtotal and tax, or why it cannot be booked.
SELECT checkout_id,
       if(count(line_no) = 0, 'empty_basket', first(problem ORDER BY line_no) FILTER (problem IS NOT NULL)) AS rejection,
       if(rejection IS NULL, sum(line_subtotal), NULL) AS order_subtotal,
       round(order_subtotal * greatest(tax_rate, 0), 2) AS tax_amount
FROM (SELECT DISTINCT checkout_id, tax_rate FROM checkouts) LEFT JOIN (${price_lines}) USING (checkout_id)
GROUP BY checkout_id, tax_rate
