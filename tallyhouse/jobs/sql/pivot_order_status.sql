SELECT customer_id, count(*) FILTER (order_status = 'COMPLETED') AS n_completed,
       count(*) FILTER (order_status = 'PENDING') AS n_pending,
       count(*) FILTER (order_status = 'CANCELLED') AS n_cancelled,
       count(*) FILTER (channel ILIKE 'web%') AS web_orders,
       count(*) FILTER (channel ILIKE 'mobile%') AS mobile_orders,
       count(*) FILTER (channel = 'Partner''s Shop') AS partners_shop_orders,
       count(DISTINCT order_date) FILTER (order_status = 'COMPLETED') AS completed_days
FROM client_a_orders
GROUP BY customer_id
