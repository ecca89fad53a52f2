WITH placed AS (
  SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY order_date DESC NULLS LAST, order_status DESC NULLS LAST, order_total DESC NULLS LAST, payment_id DESC NULLS LAST) = 1),
paid AS (
  SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id
    ORDER BY payment_method DESC NULLS LAST, payment_status DESC NULLS LAST, payment_date DESC NULLS LAST) = 1)
SELECT order_id, order_date, order_status, order_total, placed.payment_id, payment_method, payment_status, payment_date,
  CAST(date_diff('day', order_date, payment_date) AS INT) AS days_to_payment
FROM placed LEFT JOIN paid ON placed.payment_id = paid.payment_id
