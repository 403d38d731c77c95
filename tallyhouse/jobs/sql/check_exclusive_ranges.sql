WITH ranges AS (
    SELECT subscription_id, valid_from, valid_to, lead(valid_from) OVER in_order AS next_valid_from,
           lead(false, 1, true) OVER in_order AS is_last
    FROM subscription_periods
    WINDOW in_order AS (PARTITION BY subscription_id
                        ORDER BY valid_from NULLS LAST, valid_to NULLS LAST)
)
SELECT * EXCLUDE (is_last),
       ifnull(valid_to - valid_from >= if(gap_mode = 'allowed', 0, 1), false) AS bounds_ok,
       is_last OR ifnull(CASE gap_mode WHEN 'allowed' THEN valid_to <= next_valid_from
                                       WHEN 'not_allowed' THEN valid_to = next_valid_from
                                       ELSE valid_to < next_valid_from END, false) AS gap_ok
FROM (SELECT unnest(['allowed', 'not_allowed', 'required']) AS gap_mode, * FROM ranges)
WHERE NOT (bounds_ok AND gap_ok)
