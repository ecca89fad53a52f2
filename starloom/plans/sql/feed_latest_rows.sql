WITH bronze AS (
    SELECT customer_id, first_name, email, city, registration_date, last_updated_ts,
           timezone('UTC', landed_at) AS insert_timestamp, feed_file
    FROM customer_feed
)
SELECT customer_id, first_name, email, city, registration_date, last_updated_ts, insert_timestamp FROM bronze ORDER BY insert_timestamp DESC, customer_id NULLS FIRST, first_name NULLS FIRST, email NULLS FIRST, city NULLS FIRST, registration_date NULLS FIRST, last_updated_ts NULLS FIRST LIMIT 10
