SELECT 'seats' AS rule_name, subscription_id, valid_from, seats::DECIMAL(12, 2) AS checked_value
FROM subscription_periods WHERE seats NOT BETWEEN 1 AND 100
UNION ALL
SELECT 'fee', subscription_id, valid_from, fee FROM subscription_periods WHERE fee <= 0
UNION ALL
SELECT 'discount', subscription_id, valid_from, discount
FROM subscription_periods WHERE auto_renew AND discount NOT BETWEEN 0 AND fee
