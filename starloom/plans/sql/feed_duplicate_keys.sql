SELECT customer_id, count(*) AS row_count FROM customer_feed GROUP BY customer_id HAVING count(*) > 1
