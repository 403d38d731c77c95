-- uses: json_documents
WITH transactions AS (
    SELECT source_file, loaded_at, unnest(document -> '$.transactions[*]') AS txn,
           generate_subscripts(document -> '$.transactions[*]', 1) AS txn_pos
    FROM json_documents
), items AS (
    SELECT *, unnest(txn -> '$.items[*]') AS item,
           generate_subscripts(txn -> '$.items[*]', 1) AS item_pos,
           string_split(txn ->> '$.order.customer.name', ' ') AS words
    FROM transactions
)
SELECT source_file, txn_pos::INT AS txn_pos, item_pos::INT AS item_pos,
       txn ->> '$.id' AS transaction_id, txn ->> '$.order.id' AS order_id,
       txn ->> '$.order.date' AS order_date, txn ->> '$.order.customer.id' AS customer_id,
       words[1] AS first_name, words[-1] AS last_name, txn ->> '$.order.customer.email' AS email,
       txn ->> '$.payment.method' AS payment_method,
       try_cast(txn ->> '$.payment.total' AS DECIMAL(14, 2)) AS payment_amount,
       item ->> '$.sku' AS sku, item ->> '$.description' AS description,
       try_cast(item ->> '$.qty' AS BIGINT) AS quantity,
       try_cast(item ->> '$.price.amount' AS DECIMAL(12, 2)) AS unit_price, loaded_at
FROM items
