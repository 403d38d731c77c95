-- uses: payment_records
WITH buckets AS (
    SELECT n::INT AS bucket_number, if(n > 0, 25 * n - 15, NULL)::DECIMAL(14, 2) AS lower_bound,
           if(n < 41, 25 * n + 10, NULL)::DECIMAL(14, 2) AS upper_bound
    FROM range(42) numbers(n)
)
SELECT buckets.*, count(amount) AS payment_count, ifnull(sum(amount), 0) AS amount_total
FROM buckets
LEFT JOIN payment_records
  ON amount >= ifnull(lower_bound, amount) AND ifnull(amount < upper_bound, true)
GROUP BY ALL
