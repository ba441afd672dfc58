-- The checkouts whose every line can be sold, with their subtotal.
SELECT *
FROM (SELECT DISTINCT * EXCLUDE (basket) FROM checkouts)
JOIN (SELECT checkout_id, sum(line_subtotal) AS order_subtotal
      FROM (${price_lines}) GROUP BY checkout_id HAVING count(problem) = 0) USING (checkout_id)
