-- uses: xml_elements
WITH leaves AS (
    SELECT *, regexp_replace(path, '^[^/]+/Transaction/', '') AS inner_path
    FROM xml_elements
    WHERE NOT is_self_closed AND regexp_matches(path, '^[^/]+/Transaction/')
), headers AS (
    SELECT source_file, places[2] AS txn_pos, map(list(inner_path), list(text)) AS header
    FROM leaves
    WHERE text IS NOT NULL AND inner_path IN (
        'TransactionID', 'Order/OrderID', 'Order/OrderDate', 'Order/Customer/CustomerID',
        'Order/Customer/Name/FirstName', 'Order/Customer/Name/LastName',
        'Order/Customer/Name/LastLastName', 'Order/Customer/Email', 'Payment/Method',
        'Payment/Amount')
    GROUP BY ALL
), items AS (
    SELECT source_file, loaded_at, places[2] AS txn_pos, places[4] AS item_pos,
           map(list(name), list(text)) AS item
    FROM leaves
    WHERE text IS NOT NULL
      AND regexp_full_match(inner_path, 'Items/Item/(SKU|Description|Quantity|UnitPrice)')
    GROUP BY ALL
)
SELECT source_file, txn_pos::INT AS txn_pos, item_pos::INT AS item_pos,
       header['TransactionID'] AS transaction_id, header['Order/OrderID'] AS order_id,
       header['Order/OrderDate'] AS order_date, header['Order/Customer/CustomerID'] AS customer_id,
       header['Order/Customer/Name/FirstName'] AS first_name,
       coalesce(header['Order/Customer/Name/LastName'], header['Order/Customer/Name/LastLastName'])
           AS last_name,
       header['Order/Customer/Email'] AS email, header['Payment/Method'] AS payment_method,
       try_cast(header['Payment/Amount'] AS DECIMAL(14, 2)) AS payment_amount,
       item['SKU'] AS sku, item['Description'] AS description,
       try_cast(item['Quantity'] AS BIGINT) AS quantity,
       try_cast(item['UnitPrice'] AS DECIMAL(12, 2)) AS unit_price, loaded_at
FROM items LEFT JOIN headers USING (source_file, txn_pos)
