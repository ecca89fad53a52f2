SELECT p.product_id, p.product_name, count(*) AS lines, CAST(sum(l.quantity) AS BIGINT) AS units,
       sum(l.line_total) AS revenue
FROM order_lines l JOIN products p ON l.product_id = p.product_id WHERE p.is_active = false GROUP BY ALL
