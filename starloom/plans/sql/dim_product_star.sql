WITH prod AS (
    SELECT p.product_id, p.product_name, p.unit_price, p.is_active, b.brand_name, b.brand_description,
           s.subcategory_name, c.category_name, c.category_description
    FROM products p
    JOIN brands b ON p.brand_id = b.brand_id
    JOIN subcategories s ON p.subcategory_id = s.subcategory_id
    JOIN categories c ON s.category_id = c.category_id
)
SELECT * FROM prod
