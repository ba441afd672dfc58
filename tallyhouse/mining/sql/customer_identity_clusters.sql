-- Each account's cluster: the lowest id that it reaches through shared emails or names and towns.
WITH RECURSIVE folded AS (
    SELECT customer_id,
           nullif(translate(trim(COLUMNS('(email|first_name|last_name|customer_city)'), ' '),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS "\1"
    FROM customers
), links AS (
    SELECT a.customer_id, b.customer_id AS other FROM folded a JOIN folded b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM folded a JOIN folded b USING (first_name, last_name, customer_city)
), reached AS (
    SELECT customer_id, customer_id AS other FROM customers
    UNION
    SELECT reached.customer_id, links.other FROM reached JOIN links ON links.customer_id = reached.other
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id
