SELECT subscription_id, valid_from,
       unnest(['plan_name', 'valid_to', 'seats', 'fee', 'discount', 'tax', 'billed', 'auto_renew'])
           AS field_name,
       unnest([plan_name, valid_to::VARCHAR, seats::VARCHAR, fee::VARCHAR, discount::VARCHAR,
               tax::VARCHAR, billed::VARCHAR, auto_renew::VARCHAR]) AS field_value
FROM subscription_periods
