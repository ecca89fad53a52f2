WITH b AS (
    SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
n AS (SELECT count(DISTINCT order_id) AS total FROM b),
pairs AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_with_both
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_with_both, orders_with_both / n.total AS support
FROM pairs, n WHERE orders_with_both >= 2 AND orders_with_both >= 0.001 * n.total
