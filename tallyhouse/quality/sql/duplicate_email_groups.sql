-- Email addresses that several accounts share, but for ASCII case and surrounding spaces.
SELECT translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_key,
       count(*) AS accounts, count(DISTINCT email) AS spellings, min(customer_id) AS first_customer_id
FROM customers
GROUP BY email_key
HAVING email_key <> '' AND accounts > 1
