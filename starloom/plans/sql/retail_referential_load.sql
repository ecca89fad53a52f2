WITH
kept_countries AS MATERIALIZED (SELECT DISTINCT * FROM countries),
kept_states AS MATERIALIZED (SELECT DISTINCT * FROM states
    WHERE (country_id IS NULL OR country_id IN (SELECT country_id FROM kept_countries WHERE country_id IS NOT NULL))),
kept_cities AS MATERIALIZED (SELECT DISTINCT * FROM cities
    WHERE (state_id IS NULL OR state_id IN (SELECT state_id FROM kept_states WHERE state_id IS NOT NULL))),
kept_categories AS MATERIALIZED (SELECT DISTINCT * FROM categories),
kept_subcategories AS MATERIALIZED (SELECT DISTINCT * FROM subcategories
    WHERE (category_id IS NULL OR category_id IN (SELECT category_id FROM kept_categories WHERE category_id IS NOT NULL))),
kept_brands AS MATERIALIZED (SELECT DISTINCT * FROM brands),
kept_products AS MATERIALIZED (SELECT DISTINCT * FROM products
    WHERE (subcategory_id IS NULL OR subcategory_id IN (SELECT subcategory_id FROM kept_subcategories WHERE subcategory_id IS NOT NULL)) AND (brand_id IS NULL OR brand_id IN (SELECT brand_id FROM kept_brands WHERE brand_id IS NOT NULL))),
kept_customers AS MATERIALIZED (SELECT DISTINCT * FROM customers
    WHERE (city_id IS NULL OR city_id IN (SELECT city_id FROM kept_cities WHERE city_id IS NOT NULL))),
kept_payments AS MATERIALIZED (SELECT DISTINCT * FROM payments),
kept_order_headers AS MATERIALIZED (SELECT DISTINCT * FROM order_headers
    WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM kept_customers WHERE customer_id IS NOT NULL)) AND (payment_id IS NULL OR payment_id IN (SELECT payment_id FROM kept_payments WHERE payment_id IS NOT NULL))),
kept_order_lines AS MATERIALIZED (SELECT DISTINCT * FROM order_lines
    WHERE (order_id IS NULL OR order_id IN (SELECT order_id FROM kept_order_headers WHERE order_id IS NOT NULL)) AND (product_id IS NULL OR product_id IN (SELECT product_id FROM kept_products WHERE product_id IS NOT NULL))),
counts AS (
  SELECT 'countries' AS table_name, (SELECT count(*) FROM countries) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM countries)) AS different, (SELECT count(*) FROM kept_countries) AS rows_kept
  UNION ALL
  SELECT 'states' AS table_name, (SELECT count(*) FROM states) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM states)) AS different, (SELECT count(*) FROM kept_states) AS rows_kept
  UNION ALL
  SELECT 'cities' AS table_name, (SELECT count(*) FROM cities) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM cities)) AS different, (SELECT count(*) FROM kept_cities) AS rows_kept
  UNION ALL
  SELECT 'categories' AS table_name, (SELECT count(*) FROM categories) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM categories)) AS different, (SELECT count(*) FROM kept_categories) AS rows_kept
  UNION ALL
  SELECT 'subcategories' AS table_name, (SELECT count(*) FROM subcategories) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM subcategories)) AS different, (SELECT count(*) FROM kept_subcategories) AS rows_kept
  UNION ALL
  SELECT 'brands' AS table_name, (SELECT count(*) FROM brands) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM brands)) AS different, (SELECT count(*) FROM kept_brands) AS rows_kept
  UNION ALL
  SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS different, (SELECT count(*) FROM kept_products) AS rows_kept
  UNION ALL
  SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS different, (SELECT count(*) FROM kept_customers) AS rows_kept
  UNION ALL
  SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS different, (SELECT count(*) FROM kept_payments) AS rows_kept
  UNION ALL
  SELECT 'order_headers' AS table_name, (SELECT count(*) FROM order_headers) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS different, (SELECT count(*) FROM kept_order_headers) AS rows_kept
  UNION ALL
  SELECT 'order_lines' AS table_name, (SELECT count(*) FROM order_lines) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS different, (SELECT count(*) FROM kept_order_lines) AS rows_kept
)
SELECT table_name, rows_read, rows_read - different AS repeats_removed, different - rows_kept AS rows_quarantined, rows_kept
FROM counts
