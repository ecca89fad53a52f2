WITH per_customer AS (
    SELECT h.customer_id, count(DISTINCT h.order_id) AS orders, count(l.order_item_id) AS lines,
           sum(l.line_total) AS revenue
    FROM order_headers h JOIN order_lines l ON l.order_id = h.order_id
    GROUP BY h.customer_id
),
registered AS (
    SELECT customer_id,
           min(CASE WHEN regexp_full_match(registration_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN try_strptime(registration_date, '%m/%d/%Y')
                    WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN try_strptime(registration_date, '%Y-%m-%d') END)::DATE AS registered_on
    FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(year(r.registered_on) AS INTEGER) AS registration_year,
       count(p.customer_id) AS buying_customers,
       CAST(sum(p.orders) AS BIGINT) AS orders,
       CAST(sum(p.lines) AS BIGINT) AS lines,
       sum(p.revenue) AS revenue
FROM per_customer p LEFT JOIN registered r ON r.customer_id = p.customer_id
GROUP BY 1
