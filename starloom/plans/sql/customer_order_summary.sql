WITH h AS (SELECT * FROM order_headers WHERE customer_id IS NOT NULL),
s AS (SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
             count(DISTINCT order_id) AS orders FROM h GROUP BY customer_id),
r AS (SELECT h.customer_id, sum(l.line_total) AS revenue FROM h JOIN order_lines l ON h.order_id = l.order_id
      GROUP BY h.customer_id)
SELECT s.customer_id, s.first_order_date, s.last_order_date, s.orders, coalesce(r.revenue, 0.0) AS revenue
FROM s LEFT JOIN r ON s.customer_id = r.customer_id
