WITH fact AS (
    SELECT h.order_id, h.customer_id, h.order_date, h.order_status, h.payment_id, h.order_total,
           l.order_item_id, l.product_id, l.quantity, l.unit_price, l.discount_amount, l.line_total
    FROM order_headers h JOIN order_lines l ON h.order_id = l.order_id
)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(weekofyear(order_date) AS INTEGER) AS week_of_year,
       sum(line_total) AS revenue, count(DISTINCT order_id) AS orders
FROM fact WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31' GROUP BY ALL
