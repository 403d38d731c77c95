-- The days of the default calendar with their keys.
SELECT strftime(moment, '%Y%m%d')::INT AS date_key, moment::DATE AS full_date
FROM generate_series(DATE '2025-11-01', DATE '2025-12-31', INTERVAL 1 DAY) days(moment)
