-- uses: fact_orders
SELECT count(*) AS total_items, count(*) FILTER (product_key > 0) AS matched_products,
       count(*) FILTER (product_key = -1) AS missing_products,
       ((2000 * matched_products + total_items) // nullif(2 * total_items, 0) * 0.1)::DECIMAL(4, 1)
           AS match_pct
FROM fact_orders
