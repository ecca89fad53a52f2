WITH fact AS (
    SELECT h.order_id, h.customer_id, h.order_date, h.order_status, h.payment_id, h.order_total,
           l.order_item_id, l.product_id, l.quantity, l.unit_price, l.discount_amount, l.line_total
    FROM order_headers h JOIN order_lines l ON h.order_id = l.order_id
),
prod AS (
    SELECT p.product_id, p.product_name, p.unit_price, p.is_active, b.brand_name, b.brand_description,
           s.subcategory_name, c.category_name, c.category_description
    FROM products p
    JOIN brands b ON p.brand_id = b.brand_id
    JOIN subcategories s ON p.subcategory_id = s.subcategory_id
    JOIN categories c ON s.category_id = c.category_id
)
SELECT p.brand_name, CAST(year(f.order_date) AS INTEGER) AS year, sum(f.line_total) AS revenue,
       sum(f.discount_amount) AS discounts, CAST(sum(f.quantity) AS BIGINT) AS units, count(DISTINCT f.order_id) AS orders
FROM fact f JOIN prod p ON f.product_id = p.product_id WHERE f.order_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31' GROUP BY ALL
