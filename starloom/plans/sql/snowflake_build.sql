WITH fact AS (
    SELECT h.order_id, h.customer_id, h.order_date, h.order_status, h.payment_id, h.order_total,
           l.order_item_id, l.product_id, l.quantity, l.unit_price, l.discount_amount, l.line_total
    FROM order_headers h JOIN order_lines l ON h.order_id = l.order_id
),
geo AS (
    SELECT c.city_id, c.city_name, s.state_name, n.country_name
    FROM cities c JOIN states s ON c.state_id = s.state_id JOIN countries n ON s.country_id = n.country_id
)
SELECT 'fact_sales' AS object_name, 'table' AS object_kind, count(*) AS row_count FROM fact
UNION ALL SELECT 'dim_geography', 'table', count(*) FROM geo
UNION ALL SELECT 'dim_date', 'table', CAST(DATE '2026-12-31' - DATE '2024-01-01' + 1 AS BIGINT)
UNION ALL SELECT 'dim_customer', 'view', count(*) FROM customers
UNION ALL SELECT 'dim_brand', 'view', count(*) FROM brands
UNION ALL SELECT 'dim_product', 'view', count(*) FROM products
UNION ALL SELECT 'dim_payment', 'view', count(*) FROM payments
UNION ALL SELECT 'dim_category', 'view', count(*) FROM categories
UNION ALL SELECT 'dim_subcategory', 'view', count(*) FROM subcategories
