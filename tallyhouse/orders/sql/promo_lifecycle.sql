-- Promotions cut at the end of 2025, with their status on 1 December.
SELECT promo_id, least(end_date, DATE '2025-12-31') AS effective_end, (effective_end - start_date)::INT AS duration_days,
       if(effective_end > DATE '2025-12-01', 'active', 'expired') AS new_status,
       new_status <> promo_status AS status_changed
FROM promotions
