SELECT rule_name, subscription_id, plan_name, valid_from, valid_to, fee, discount, tax, billed
FROM (
    SELECT 'billed_adds_up' AS rule_name, * FROM subscription_periods
    WHERE billed <> fee - discount + tax
    UNION ALL
    SELECT 'ends_after_start', * FROM subscription_periods
    WHERE plan_name <> 'Trial' AND valid_to <= valid_from
)
