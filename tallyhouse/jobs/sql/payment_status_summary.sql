-- uses: stg_payments
SELECT row_number() OVER (ORDER BY upper(status)) AS payment_status_key,
       upper(status) AS payment_status,
       CASE WHEN payment_status = 'PENDING' THEN false
            WHEN payment_status IN ('COMPLETED', 'SETTLED', 'FAILED', 'REFUNDED', 'CANCELLED')
            THEN true END AS is_terminal,
       count(*) AS payment_count, ifnull(sum(amount), 0) AS amount_total
FROM stg_payments
WHERE status <> ''
GROUP BY upper(status)
UNION ALL
SELECT -1, 'Unknown', NULL, count(*), ifnull(sum(amount), 0)
FROM stg_payments
WHERE ifnull(status, '') = ''
