-- Each order's discount on its lines, by largest remainder.
WITH weighed AS (
    SELECT order_item_id, order_id, line_total, (100 * greatest(total_discount, 0))::HUGEINT AS discount,
           (100 * greatest(line_total, 0))::HUGEINT AS weight,
           nullif(sum(weight) OVER (PARTITION BY order_id), 0) AS order_weight
    FROM order_items JOIN (${order_promo_usage}) USING (order_id)
), floored AS (
    SELECT *, discount * weight // order_weight AS cents,
           discount - sum(cents) OVER (PARTITION BY order_id) AS spare,
           row_number() OVER (PARTITION BY order_id ORDER BY discount * weight % order_weight DESC, order_item_id) AS place
    FROM weighed
)
SELECT order_item_id, order_id, coalesce(cents + (place <= spare)::INT, 0)::BIGINT * 0.01 AS allocated_discount,
       line_total - allocated_discount AS net_line_total
FROM floored
