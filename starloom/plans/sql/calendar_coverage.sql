WITH orders AS (SELECT order_id, min(order_date) AS order_date FROM order_headers GROUP BY order_id)
SELECT DATE '2024-01-01' AS first_date, DATE '2026-12-31' AS last_date, CAST(1096 AS BIGINT) AS total_days,
       count(*) FILTER (WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31') AS orders_covered,
       count(*) FILTER (WHERE order_date NOT BETWEEN DATE '2024-01-01' AND DATE '2026-12-31') AS orders_outside,
       count(*) FILTER (WHERE order_date IS NULL) AS orders_undated
FROM orders
