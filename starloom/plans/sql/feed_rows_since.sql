WITH bronze AS (
    SELECT customer_id, first_name, email, city, registration_date, last_updated_ts,
           timezone('UTC', landed_at) AS insert_timestamp, feed_file
    FROM customer_feed
)
SELECT customer_id, first_name, email, city, registration_date, last_updated_ts, insert_timestamp FROM bronze WHERE insert_timestamp > TIMESTAMP '2024-07-01 00:00:00'
