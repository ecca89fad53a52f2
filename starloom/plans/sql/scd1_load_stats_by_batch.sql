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
reduced AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, insert_timestamp ORDER BY last_updated_ts DESC NULLS LAST, insert_timestamp DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, first_name DESC NULLS LAST, registration_date DESC NULLS LAST) AS rn
        FROM gated
    ) WHERE rn = 1
),
cmp AS (
    SELECT insert_timestamp,
           lag(insert_timestamp) OVER w IS NULL AS is_new,
           first_name IS DISTINCT FROM lag(first_name) OVER w OR email IS DISTINCT FROM lag(email) OVER w OR city IS DISTINCT FROM lag(city) OVER w OR registration_date IS DISTINCT FROM lag(registration_date) OVER w OR last_updated_ts IS DISTINCT FROM lag(last_updated_ts) OVER w AS changed
    FROM reduced WINDOW w AS (PARTITION BY customer_id ORDER BY insert_timestamp)
),
st AS (
    SELECT insert_timestamp, count(*) FILTER (WHERE is_new) AS inserted,
           count(*) FILTER (WHERE NOT is_new AND changed) AS updated,
           count(*) FILTER (WHERE NOT is_new AND NOT changed) AS unchanged
    FROM cmp GROUP BY ALL
),
rd AS (SELECT insert_timestamp, count(*) AS rows_read, count(*) FILTER (WHERE kept) AS rows_kept FROM flagged GROUP BY ALL)
SELECT rd.insert_timestamp AS batch_landed_at, rd.rows_read, rd.rows_kept, coalesce(st.inserted, 0) AS inserted,
       coalesce(st.updated, 0) AS updated, coalesce(st.unchanged, 0) AS unchanged
FROM rd LEFT JOIN st ON rd.insert_timestamp = st.insert_timestamp
