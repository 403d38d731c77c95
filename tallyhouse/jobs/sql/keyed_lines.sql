-- uses: identified_lines, dim_customer, dim_product
-- Identified lines with what the two large dimensions know about them, null if unmatched.
SELECT l.*, customer_key, full_name, product_key, is_price_valid,
       (l.quantity::DECIMAL(20, 0) * l.unit_price)::DECIMAL(38, 2) AS signed_total
FROM identified_lines l
LEFT JOIN (FROM dim_customer WHERE customer_key > 0) USING (client_key, customer_id)
LEFT JOIN (FROM dim_product WHERE product_key > 0) USING (client_key, sku)
