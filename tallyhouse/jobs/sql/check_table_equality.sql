SELECT min(which_diff) AS which_diff, product_name, category,
       round(try_cast(regexp_extract(r.unit_price, '^ *([+-]?[\d.]+([eE][+-]?\d+)?) *$', 1)
                      AS DECIMAL(12, 2)), 1)::DECIMAL(12, 1) AS unit_price,
       currency, is_active
FROM (
    SELECT 'a_minus_b' AS which_diff, * FROM client_a_products
    UNION ALL BY NAME
    SELECT 'b_minus_a' AS which_diff, * FROM client_c_products
) r
GROUP BY ALL
HAVING count(DISTINCT r.which_diff) = 1
