SELECT subscription_id, valid_from,
       lag(valid_from) OVER (PARTITION BY subscription_id ORDER BY valid_from)
           AS previous_valid_from
FROM subscription_periods
WHERE plan_name = 'Weekly Crate' AND valid_from IS NOT NULL
QUALIFY valid_from - previous_valid_from <> 7
