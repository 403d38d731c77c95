SELECT source_file, row_seq, payment_id, order_id
FROM client_c_payments
ANTI JOIN (FROM client_c_orders WHERE order_status <> 'CANCELLED') USING (order_id)
WHERE status = 'SETTLED' AND order_id IS NOT NULL
