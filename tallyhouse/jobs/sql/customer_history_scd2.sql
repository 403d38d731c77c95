-- uses: customer_records
WITH counted AS (
    SELECT DISTINCT ON (client_id, customer_id, loaded_at) *,
           {'email': email, 'tier': loyalty_tier, 'active': is_active} AS state
    FROM customer_records
    WHERE customer_id <> ''
    ORDER BY source_file DESC, row_seq DESC
), starts AS (
    FROM counted
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY client_id, customer_id ORDER BY loaded_at)
)
SELECT client_id, customer_id, (row_number() OVER member)::INT AS version_number, email,
       loyalty_tier, is_active, loaded_at AS valid_from, lead(loaded_at) OVER member AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW member AS (PARTITION BY client_id, customer_id ORDER BY loaded_at)
