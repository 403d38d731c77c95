-- uses: xml_elements
SELECT path AS element_path, count(*) AS occurrences, count(DISTINCT source_file) AS file_count,
       min(loaded_at) AS first_loaded_at,
       regexp_full_match(path, 'SalesData(/Transaction(/TransactionID'
           || '|/Order(/OrderID|/OrderDate|/Customer(/CustomerID|/Email'
           || '|/Name(/FirstName|/LastName|/LastLastName)?)?)?'
           || '|/Payment(/Method|/Amount)?'
           || '|/Items(/Item(/SKU|/Description|/Quantity|/UnitPrice)?)?)?)?') AS is_known
FROM xml_elements
GROUP BY path
