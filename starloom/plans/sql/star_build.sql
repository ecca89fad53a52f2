WITH fact AS (
    SELECT h.order_id, h.customer_id, h.order_date, h.order_status, h.payment_id, h.order_total,
           l.order_item_id, l.product_id, l.quantity, l.unit_price, l.discount_amount, l.line_total
    FROM order_headers h JOIN order_lines l ON h.order_id = l.order_id
),
geo AS (
    SELECT c.city_id, c.city_name, s.state_name, n.country_name
    FROM cities c JOIN states s ON c.state_id = s.state_id JOIN countries n ON s.country_id = n.country_id
),
prod AS (
    SELECT p.product_id, p.product_name, p.unit_price, p.is_active, b.brand_name, b.brand_description,
           s.subcategory_name, c.category_name, c.category_description
    FROM products p
    JOIN brands b ON p.brand_id = b.brand_id
    JOIN subcategories s ON p.subcategory_id = s.subcategory_id
    JOIN categories c ON s.category_id = c.category_id
)
SELECT 'fact_sales' AS object_name, 'table' AS object_kind, count(*) AS row_count FROM fact
UNION ALL SELECT 'dim_customer', 'table', count(*) FROM customers c JOIN geo g ON c.city_id = g.city_id
UNION ALL SELECT 'dim_product', 'table', count(*) FROM prod
UNION ALL SELECT 'dim_date', 'table', CAST(DATE '2026-12-31' - DATE '2024-01-01' + 1 AS BIGINT)
UNION ALL SELECT 'dim_payment', 'view', count(*) FROM payments
