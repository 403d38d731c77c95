SELECT subscription_id, fee + tax AS gross_amount, fee - discount AS net_amount,
       billed + discount - fee - tax AS unexplained_amount,
       net_amount::DOUBLE / nullif(seats, 0) AS net_per_seat,
       discount::DOUBLE / nullif(fee, 0)::DOUBLE AS discount_rate
FROM (
    SELECT subscription_id, ifnull(sum(fee), 0) AS fee, ifnull(sum(tax), 0) AS tax,
           ifnull(sum(discount), 0) AS discount, ifnull(sum(billed), 0) AS billed,
           sum(seats) AS seats
    FROM subscription_periods
    GROUP BY subscription_id
)
