WITH bronze AS (
    SELECT customer_id, first_name, email, city, registration_date, last_updated_ts,
           timezone('UTC', landed_at) AS insert_timestamp, feed_file
    FROM customer_feed
),
clean AS (
    SELECT customer_id,
           CASE WHEN first_name IS NULL THEN NULL ELSE array_to_string(list_transform(
               string_split(trim(first_name, ' '), ' '), lambda w: CASE w[1] WHEN 'ß' THEN 'ß' ELSE upper(w[1]) END || lower(w[2:])), ' ') END AS first_name,
           lower(email) AS email,
           city,
           CASE WHEN regexp_full_match(registration_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
                THEN try_strptime(registration_date, '%d-%b-%Y') END AS registration_date,
           CASE WHEN regexp_full_match(last_updated_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(last_updated_ts, '%Y-%m-%d %H:%M:%S') END AS last_updated_ts,
           insert_timestamp, feed_file
    FROM bronze
),
rejected AS (
    SELECT feed_file, insert_timestamp AS landed_at,
           CASE WHEN customer_id IS NULL THEN 'null_key'
                WHEN first_name IS NULL THEN 'null_first_name'
                WHEN email IS NULL THEN 'null_email'
                WHEN NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') THEN 'invalid_email'
           END AS reason,
           count(*) OVER (PARTITION BY feed_file, insert_timestamp) AS rows_read
    FROM clean
)
SELECT feed_file, landed_at, reason, count(*) AS rows_rejected, any_value(rows_read) AS rows_read,
       count(*) / any_value(rows_read) AS rejected_share
FROM rejected WHERE reason IS NOT NULL
GROUP BY feed_file, landed_at, reason
