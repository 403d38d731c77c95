-- uses: checked_lines, dim_product_master
SELECT master_client_id, master_sku, master_name, count(DISTINCT client_id) AS selling_clients,
       count(*) AS line_count, sum(signed_total) AS revenue
FROM checked_lines JOIN dim_product_master USING (client_id, sku)
WHERE NOT (is_duplicate OR has_negative_amt)
GROUP BY ALL
