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
flagged AS (
    SELECT *, coalesce(customer_id IS NOT NULL AND first_name IS NOT NULL AND email IS NOT NULL
              AND regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), false) AS kept
    FROM clean
),
gated AS (
    SELECT customer_id, first_name, email, city, registration_date, last_updated_ts, insert_timestamp
    FROM flagged WHERE kept
),
per_key AS (
    SELECT feed_file, customer_id, count(*) AS n,
           count(*) FILTER (WHERE customer_id IS NULL) AS null_keys,
           count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')) AS invalid_emails,
           count(*) FILTER (WHERE first_name IS NULL) AS null_first_name,
           count(*) FILTER (WHERE email IS NULL) AS null_email,
           count(*) FILTER (WHERE registration_date IS NULL) AS null_registration_date,
           count(*) FILTER (WHERE last_updated_ts IS NULL) AS null_last_updated_ts,
           count(*) FILTER (WHERE coalesce(registration_date > file_at OR last_updated_ts > file_at, false)) AS future_dates,
           count(*) FILTER (WHERE kept) AS rows_kept
    FROM (SELECT *, max(insert_timestamp) OVER (PARTITION BY feed_file) AS file_at FROM flagged) GROUP BY feed_file, customer_id
),
wide AS (
    SELECT feed_file, CAST(sum(n) AS BIGINT) AS rows_read, CAST(sum(null_keys) AS BIGINT) AS null_keys,
           CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
           CAST(sum(invalid_emails) AS BIGINT) AS invalid_emails, CAST(sum(null_first_name) AS BIGINT) AS null_first_name,
           CAST(sum(null_email) AS BIGINT) AS null_email, CAST(sum(null_registration_date) AS BIGINT) AS null_registration_date,
           CAST(sum(null_last_updated_ts) AS BIGINT) AS null_last_updated_ts, CAST(sum(future_dates) AS BIGINT) AS future_dates,
           CAST(sum(rows_kept) AS BIGINT) AS rows_kept, CAST(sum(n) - sum(rows_kept) AS BIGINT) AS rows_rejected
    FROM per_key GROUP BY feed_file
)
SELECT feed_file, metric, value FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (feed_file)) INTO NAME metric VALUE value)
