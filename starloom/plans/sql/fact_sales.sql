WITH fact AS (
    SELECT h.order_id, h.customer_id, h.order_date, h.order_status, h.payment_id, h.order_total,
           l.order_item_id, l.product_id, l.quantity, l.unit_price, l.discount_amount, l.line_total
    FROM order_headers h JOIN order_lines l ON h.order_id = l.order_id
)
SELECT * FROM fact
