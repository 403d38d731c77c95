SELECT order_id, nullif(failed, 0) AS count_our_model, nullif(settled, 0) AS count_comparison_model,
       if(least(failed, settled) = 0, 0, excess) AS row_count_delta, excess AS strict_delta
FROM (
    SELECT order_id, count(*) FILTER (status = 'FAILED') AS failed,
           count(*) FILTER (status = 'SETTLED') AS settled,
           if(failed = settled, 1, greatest(failed - settled, 0)) AS excess
    FROM client_c_payments
    WHERE order_id IS NOT NULL AND status IN ('FAILED', 'SETTLED')
    GROUP BY order_id
)
