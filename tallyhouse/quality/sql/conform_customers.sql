-- Customers with typed dates and flags, and text cut to its limits.
WITH typed AS (
    SELECT *,
           if(regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND signup_date NOT LIKE '0000%',
              try_cast(signup_date AS DATE), NULL) AS signed_up,
           if(marketing_opt_in IN (0, 1), marketing_opt_in = 1, NULL) AS opted_in
    FROM customers
)
SELECT customer_id, left(first_name, 60) AS first_name, left(last_name, 60) AS last_name, left(email, 120) AS email,
       signed_up AS signup_date, left(customer_city, 80) AS customer_city, customer_country, opted_in AS marketing_opt_in,
       coalesce(length(typed.first_name) > 60 OR length(typed.last_name) > 60 OR length(typed.email) > 120
                OR length(typed.customer_city) > 80, FALSE) AS was_cut,
       (typed.signup_date IS NOT NULL AND signed_up IS NULL)
           OR (typed.marketing_opt_in IS NOT NULL AND opted_in IS NULL) AS was_unreadable
FROM typed
