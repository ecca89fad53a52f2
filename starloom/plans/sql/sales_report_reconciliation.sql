WITH geography AS (WITH geo AS (
    SELECT c.city_id, c.city_name, s.state_name, n.country_name
    FROM cities c JOIN states s ON c.state_id = s.state_id JOIN countries n ON s.country_id = n.country_id
)
SELECT * FROM geo), product AS (WITH prod AS (
    SELECT p.product_id, p.product_name, p.unit_price, p.is_active, b.brand_name, b.brand_description,
           s.subcategory_name, c.category_name, c.category_description
    FROM products p
    JOIN brands b ON p.brand_id = b.brand_id
    JOIN subcategories s ON p.subcategory_id = s.subcategory_id
    JOIN categories c ON s.category_id = c.category_id
)
SELECT * FROM prod),
headers AS (SELECT order_id, any_value(order_date) AS order_date, any_value(customer_id) AS customer_id, count(*) AS copies FROM order_headers GROUP BY order_id),
buyers AS (SELECT customer_id, any_value(city_id) AS city_id, count(*) AS copies FROM customers GROUP BY customer_id),
lines AS (
  SELECT l.line_total, h.copies AS header_copies, b.copies AS buyer_copies,
    CASE WHEN h.order_id IS NULL THEN 'no_order' WHEN h.order_date IS NULL THEN 'no_date'
      WHEN h.order_date NOT BETWEEN DATE '2024-01-01' AND DATE '2026-12-31' THEN 'outside_calendar' END AS early,
    CASE WHEN b.customer_id IS NULL THEN 'no_customer' WHEN b.city_id IS NULL OR b.city_id NOT IN (SELECT city_id FROM geography) THEN 'no_place' ELSE 'reported' END AS place,
    CASE WHEN l.product_id IS NULL OR l.product_id NOT IN (SELECT product_id FROM product) THEN 'no_product' ELSE 'reported' END AS product
  FROM order_lines l LEFT JOIN headers h USING (order_id) LEFT JOIN buyers b USING (customer_id)
), outcomes AS (
  SELECT 'country_year' AS report, coalesce(early, place) AS outcome, line_total, header_copies * buyer_copies - 1 AS extra FROM lines
  UNION ALL SELECT 'year_category', coalesce(early, product), line_total, header_copies - 1 FROM lines
)
SELECT report, outcome, count(*) AS lines, sum(line_total) AS revenue FROM outcomes GROUP BY ALL
UNION ALL
SELECT report, 'multiplied', CAST(sum(extra) AS BIGINT), sum(line_total * extra) FROM outcomes WHERE outcome = 'reported' AND extra > 0 GROUP BY ALL
