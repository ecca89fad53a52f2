WITH h AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM order_headers
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
c AS (SELECT customer_id, min(m) AS cohort FROM h GROUP BY customer_id),
sz AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month,
       CAST((year(h.m) - year(c.cohort)) * 12 + month(h.m) - month(c.cohort) AS INTEGER) AS month_offset,
       sz.cohort_size, count(*) AS active_customers
FROM h JOIN c ON h.customer_id = c.customer_id JOIN sz ON sz.cohort = c.cohort GROUP BY ALL
