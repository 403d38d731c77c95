-- uses: stg_orders, calendar_days
-- Staged orders with the key of their date, null outside the calendar.
SELECT o.*, date_key FROM stg_orders o LEFT JOIN calendar_days ON full_date = order_date
