WITH fact AS (
    SELECT h.order_id, h.customer_id, h.order_date, h.order_status, h.payment_id, h.order_total,
           l.order_item_id, l.product_id, l.quantity, l.unit_price, l.discount_amount, l.line_total
    FROM order_headers h JOIN order_lines l ON h.order_id = l.order_id
)
SELECT p.payment_method, p.payment_status, CAST(year(f.order_date) AS INTEGER) AS year, sum(f.line_total) AS revenue,
       count(DISTINCT f.order_id) AS orders
FROM fact f JOIN payments p ON f.payment_id = p.payment_id WHERE f.order_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31' GROUP BY ALL
