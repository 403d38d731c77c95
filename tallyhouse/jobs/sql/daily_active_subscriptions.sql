SELECT moment::DATE AS date_day, count(DISTINCT subscription_id) AS active_subscriptions
FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) days(moment)
LEFT JOIN subscription_periods
  ON valid_from <= moment::DATE AND ifnull(valid_to, DATE '9999-12-31') > moment::DATE
GROUP BY moment
