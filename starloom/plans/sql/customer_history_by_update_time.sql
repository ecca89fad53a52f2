WITH gated AS (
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
)
SELECT customer_id, first_name, email, city, registration_date, last_updated_ts, insert_timestamp FROM gated
), chosen AS (
  SELECT * FROM gated WHERE last_updated_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, last_updated_ts ORDER BY insert_timestamp DESC NULLS LAST,
    email DESC NULLS LAST, city DESC NULLS LAST, first_name DESC NULLS LAST, registration_date DESC NULLS LAST) = 1
), opening AS (
  SELECT * FROM chosen
  WINDOW w AS (PARTITION BY customer_id ORDER BY last_updated_ts)
  QUALIFY row_number() OVER w = 1 OR (first_name, email, city, registration_date)
    IS DISTINCT FROM (lag(first_name) OVER w, lag(email) OVER w, lag(city) OVER w, lag(registration_date) OVER w)
)
SELECT customer_id, first_name, email, city, registration_date, last_updated_ts AS valid_from,
  lead(last_updated_ts) OVER (PARTITION BY customer_id ORDER BY last_updated_ts) AS valid_to
FROM opening
