WITH o AS (
    SELECT DISTINCT order_id, payment_id FROM order_headers WHERE lower(trim(order_status, ' ')) = 'completed'
),
p AS (SELECT payment_id, min(payment_status) AS payment_status,
             bool_or(lower(trim(payment_status, ' ')) = 'completed') AS ok FROM payments GROUP BY payment_id)
SELECT order_id, o.payment_id, p.payment_status,
       CASE WHEN o.payment_id IS NULL THEN 'no_payment_id' WHEN p.payment_id IS NULL THEN 'missing_payment'
            WHEN NOT p.ok THEN 'status_mismatch' END AS issue
FROM o LEFT JOIN p ON o.payment_id = p.payment_id
WHERE o.payment_id IS NULL OR p.payment_id IS NULL OR NOT p.ok
