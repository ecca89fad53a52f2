WITH fact AS (
    SELECT h.order_id, h.customer_id, h.order_date, h.order_status, h.payment_id, h.order_total,
           l.order_item_id, l.product_id, l.quantity, l.unit_price, l.discount_amount, l.line_total
    FROM order_headers h JOIN order_lines l ON h.order_id = l.order_id
),
geo AS (
    SELECT c.city_id, c.city_name, s.state_name, n.country_name
    FROM cities c JOIN states s ON c.state_id = s.state_id JOIN countries n ON s.country_id = n.country_id
),
placed AS (
    SELECT f.*, g.city_name, g.state_name, g.country_name
    FROM fact f JOIN customers c ON f.customer_id = c.customer_id JOIN geo g ON c.city_id = g.city_id
    WHERE f.order_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
),
monthly AS (
    SELECT country_name, strftime(order_date, '%Y-%m') AS year_month, sum(line_total) AS revenue
    FROM placed GROUP BY ALL
)
SELECT country_name, year_month, revenue,
       sum(revenue) OVER (PARTITION BY country_name ORDER BY year_month ROWS UNBOUNDED PRECEDING) AS cumulative_revenue
FROM monthly
