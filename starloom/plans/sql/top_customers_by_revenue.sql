WITH fact AS (
    SELECT h.order_id, h.customer_id, h.order_date, h.order_status, h.payment_id, h.order_total,
           l.order_item_id, l.product_id, l.quantity, l.unit_price, l.discount_amount, l.line_total
    FROM order_headers h JOIN order_lines l ON h.order_id = l.order_id
),
per AS (
    SELECT customer_id, sum(line_total) AS revenue, count(DISTINCT order_id) AS orders
    FROM fact WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31' AND customer_id IS NOT NULL GROUP BY ALL
)
SELECT rank, customer_id, revenue, orders FROM (
    SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id) AS INTEGER) AS rank FROM per
) WHERE rank <= 100
