WITH sales AS (
    SELECT h.customer_id, h.order_id, date_trunc('month', h.order_date) AS month, l.line_total
    FROM order_headers h JOIN order_lines l ON h.order_id = l.order_id
    WHERE h.customer_id IS NOT NULL AND h.order_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
),
grid AS (
    SELECT customer_id, unnest(generate_series(min(month)::TIMESTAMP, TIMESTAMP '2026-12-01', INTERVAL 1 MONTH))::DATE AS at
    FROM sales GROUP BY customer_id
),
monthly AS (
    SELECT customer_id, month, count(DISTINCT order_id) AS orders, coalesce(sum(line_total), 0) AS revenue FROM sales GROUP BY ALL
),
first_seen AS (
    SELECT customer_id, month, count(*) AS fresh
    FROM (SELECT customer_id, order_id, min(month) AS month FROM sales GROUP BY ALL) GROUP BY ALL
)
SELECT g.customer_id, strftime(g.at, '%Y-%m') AS year_month, coalesce(m.orders, 0) AS orders, coalesce(m.revenue, 0.0) AS revenue,
       CAST(sum(coalesce(f.fresh, 0)) OVER so_far AS BIGINT) AS orders_to_date, sum(coalesce(m.revenue, 0.0)) OVER so_far AS revenue_to_date,
       CAST(date_diff('month', max(m.month) OVER so_far, g.at) AS INT) AS months_since_order
FROM grid g LEFT JOIN monthly m ON g.customer_id = m.customer_id AND g.at = m.month
LEFT JOIN first_seen f ON g.customer_id = f.customer_id AND g.at = f.month
WINDOW so_far AS (PARTITION BY g.customer_id ORDER BY g.at)
