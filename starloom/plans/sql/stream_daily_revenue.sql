SELECT h.order_date, sum(l.line_total) AS revenue, count(l.order_item_id) AS lines, count(DISTINCT l.order_id) AS orders
FROM order_lines l JOIN order_headers h ON l.order_id = h.order_id
WHERE h.order_date IS NOT NULL GROUP BY h.order_date
