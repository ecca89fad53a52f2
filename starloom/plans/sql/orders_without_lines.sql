SELECT DISTINCT order_id, customer_id, order_date, order_status, order_total
FROM order_headers h WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = h.order_id)
