-- The raw CSV tables and the number of their business columns.
FROM (VALUES ('client_a_customers', 7), ('client_c_customers', 5), ('client_a_orders', 5),
             ('client_c_orders', 4), ('client_a_products', 6), ('client_c_products', 6),
             ('client_c_payments', 6)) t(target_table, width)
