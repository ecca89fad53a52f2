WITH totals AS (
    SELECT h.customer_id, max(h.order_date) AS last_order_date, count(DISTINCT h.order_id) AS orders,
           round(coalesce(sum(l.line_total), 0), 2) AS revenue
    FROM order_headers h JOIN order_lines l ON h.order_id = l.order_id
    WHERE h.customer_id IS NOT NULL AND h.order_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
    GROUP BY h.customer_id
)
SELECT *, CAST(1 + (5 * (rank() OVER (ORDER BY last_order_date) - 1)) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY orders) - 1)) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY revenue) - 1)) // count(*) OVER () AS INT) AS revenue_score
FROM totals
