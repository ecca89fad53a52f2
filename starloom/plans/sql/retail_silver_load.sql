SELECT 'countries' AS table_name, count(*) AS row_count FROM countries
UNION ALL
SELECT 'states' AS table_name, count(*) AS row_count FROM states
UNION ALL
SELECT 'cities' AS table_name, count(*) AS row_count FROM cities
UNION ALL
SELECT 'categories' AS table_name, count(*) AS row_count FROM categories
UNION ALL
SELECT 'subcategories' AS table_name, count(*) AS row_count FROM subcategories
UNION ALL
SELECT 'brands' AS table_name, count(*) AS row_count FROM brands
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL
SELECT 'order_headers' AS table_name, count(*) AS row_count FROM order_headers
UNION ALL
SELECT 'order_lines' AS table_name, count(*) AS row_count FROM order_lines
UNION ALL
SELECT 'payments' AS table_name, count(*) AS row_count FROM payments
