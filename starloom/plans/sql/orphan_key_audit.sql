SELECT 'order_lines.order_id' AS relationship, count(*) AS child_rows, count(*) FILTER (WHERE t.order_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE t.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers x WHERE x.order_id = t.order_id)) AS orphan_rows
FROM order_lines t
UNION ALL
SELECT 'order_lines.product_id' AS relationship, count(*) AS child_rows, count(*) FILTER (WHERE t.product_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE t.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products x WHERE x.product_id = t.product_id)) AS orphan_rows
FROM order_lines t
UNION ALL
SELECT 'order_headers.customer_id' AS relationship, count(*) AS child_rows, count(*) FILTER (WHERE t.customer_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE t.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers x WHERE x.customer_id = t.customer_id)) AS orphan_rows
FROM order_headers t
UNION ALL
SELECT 'order_headers.payment_id' AS relationship, count(*) AS child_rows, count(*) FILTER (WHERE t.payment_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE t.payment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payments x WHERE x.payment_id = t.payment_id)) AS orphan_rows
FROM order_headers t
UNION ALL
SELECT 'customers.city_id' AS relationship, count(*) AS child_rows, count(*) FILTER (WHERE t.city_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE t.city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cities x WHERE x.city_id = t.city_id)) AS orphan_rows
FROM customers t
UNION ALL
SELECT 'cities.state_id' AS relationship, count(*) AS child_rows, count(*) FILTER (WHERE t.state_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE t.state_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM states x WHERE x.state_id = t.state_id)) AS orphan_rows
FROM cities t
UNION ALL
SELECT 'states.country_id' AS relationship, count(*) AS child_rows, count(*) FILTER (WHERE t.country_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE t.country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM countries x WHERE x.country_id = t.country_id)) AS orphan_rows
FROM states t
UNION ALL
SELECT 'products.subcategory_id' AS relationship, count(*) AS child_rows, count(*) FILTER (WHERE t.subcategory_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE t.subcategory_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subcategories x WHERE x.subcategory_id = t.subcategory_id)) AS orphan_rows
FROM products t
UNION ALL
SELECT 'products.brand_id' AS relationship, count(*) AS child_rows, count(*) FILTER (WHERE t.brand_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE t.brand_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brands x WHERE x.brand_id = t.brand_id)) AS orphan_rows
FROM products t
UNION ALL
SELECT 'subcategories.category_id' AS relationship, count(*) AS child_rows, count(*) FILTER (WHERE t.category_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE t.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories x WHERE x.category_id = t.category_id)) AS orphan_rows
FROM subcategories t
