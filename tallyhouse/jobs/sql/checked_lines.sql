-- uses: keyed_lines, calendar_days
-- Keyed lines with the key of their own date and their faults.
SELECT l.*, date_key, 'Client ' || client_id AS client_name,
       ifnull(quantity < 0, false) AS has_negative_qty,
       ifnull(payment_amount < 0 OR unit_price < 0, false) AS has_negative_amt,
       order_day IS NULL AS has_missing_date,
       customer_key IS NULL OR product_key IS NULL AS has_invalid_ref,
       ifnull(sku, '') = '' AS has_missing_sku
FROM keyed_lines l LEFT JOIN calendar_days ON full_date = order_day
