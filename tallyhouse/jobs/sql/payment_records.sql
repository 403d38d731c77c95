-- Every raw payment record, cleaned.
SELECT *, coalesce(amount < 0 AND upper(status) <> 'REFUNDED'
                   OR amount = 0 AND upper(status) NOT IN ('REFUNDED', 'CANCELLED'), false)
              AS has_negative_amt
FROM (
    SELECT 'C' AS client_id, trim(payment_id, ' ') AS payment_id, trim(order_id, ' ') AS order_id,
           trim(payment_method, ' ') AS payment_method,
           try_cast(regexp_extract(amount, '^ *([+-]?[\d.]+([eE][+-]?\d+)?) *$', 1)
                    AS DECIMAL(14, 2)) AS amount,
           trim(currency, ' ') AS currency, trim(status, ' ') AS status,
           loaded_at, source_file, row_seq
    FROM client_c_payments
)
