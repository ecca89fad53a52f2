WITH RECURSIVE bronze AS (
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
ev AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY insert_timestamp) AS rn
    FROM reduced
),
fold AS (
    SELECT customer_id, rn, first_name, email, city, registration_date, last_updated_ts, insert_timestamp,
           insert_timestamp AS effective_from
    FROM ev WHERE rn = 1
    UNION ALL
    SELECT customer_id, rn, first_name, email, city, registration_date, last_updated_ts, insert_timestamp,
           CASE WHEN chg THEN batch_at ELSE effective_from END AS effective_from
    FROM (
        SELECT e.customer_id, e.rn, e.insert_timestamp AS batch_at, f.effective_from, (coalesce(f.first_name <> e.first_name, false) OR coalesce(f.email <> e.email, false) OR coalesce(f.city <> e.city, false) OR coalesce(f.registration_date <> e.registration_date, false) OR coalesce(f.last_updated_ts <> e.last_updated_ts, false)) AS chg,
               CASE WHEN (coalesce(f.first_name <> e.first_name, false) OR coalesce(f.email <> e.email, false) OR coalesce(f.city <> e.city, false) OR coalesce(f.registration_date <> e.registration_date, false) OR coalesce(f.last_updated_ts <> e.last_updated_ts, false)) THEN e.first_name ELSE f.first_name END AS first_name, CASE WHEN (coalesce(f.first_name <> e.first_name, false) OR coalesce(f.email <> e.email, false) OR coalesce(f.city <> e.city, false) OR coalesce(f.registration_date <> e.registration_date, false) OR coalesce(f.last_updated_ts <> e.last_updated_ts, false)) THEN e.email ELSE f.email END AS email, CASE WHEN (coalesce(f.first_name <> e.first_name, false) OR coalesce(f.email <> e.email, false) OR coalesce(f.city <> e.city, false) OR coalesce(f.registration_date <> e.registration_date, false) OR coalesce(f.last_updated_ts <> e.last_updated_ts, false)) THEN e.city ELSE f.city END AS city, CASE WHEN (coalesce(f.first_name <> e.first_name, false) OR coalesce(f.email <> e.email, false) OR coalesce(f.city <> e.city, false) OR coalesce(f.registration_date <> e.registration_date, false) OR coalesce(f.last_updated_ts <> e.last_updated_ts, false)) THEN e.registration_date ELSE f.registration_date END AS registration_date, CASE WHEN (coalesce(f.first_name <> e.first_name, false) OR coalesce(f.email <> e.email, false) OR coalesce(f.city <> e.city, false) OR coalesce(f.registration_date <> e.registration_date, false) OR coalesce(f.last_updated_ts <> e.last_updated_ts, false)) THEN e.last_updated_ts ELSE f.last_updated_ts END AS last_updated_ts, CASE WHEN (coalesce(f.first_name <> e.first_name, false) OR coalesce(f.email <> e.email, false) OR coalesce(f.city <> e.city, false) OR coalesce(f.registration_date <> e.registration_date, false) OR coalesce(f.last_updated_ts <> e.last_updated_ts, false)) THEN e.insert_timestamp ELSE f.insert_timestamp END AS insert_timestamp
        FROM fold f JOIN ev e ON e.customer_id = f.customer_id AND e.rn = f.rn + 1
    )
),
versions AS (
    SELECT DISTINCT ON (customer_id, effective_from) customer_id, first_name, email, city, registration_date, last_updated_ts, insert_timestamp, effective_from
    FROM fold ORDER BY customer_id, effective_from, rn
),
history AS (
    SELECT customer_id, first_name, email, city, registration_date, last_updated_ts, insert_timestamp, effective_from,
           lead(effective_from) OVER (PARTITION BY customer_id ORDER BY effective_from) AS effective_to,
           lead(effective_from) OVER (PARTITION BY customer_id ORDER BY effective_from) IS NULL AS is_current
    FROM versions
),
prev AS (
    SELECT *, lag(first_name) OVER w AS p_first_name, lag(email) OVER w AS p_email, lag(city) OVER w AS p_city, lag(registration_date) OVER w AS p_registration_date, lag(last_updated_ts) OVER w AS p_last_updated_ts, lag(effective_from) OVER w AS p_from
    FROM history WINDOW w AS (PARTITION BY customer_id ORDER BY effective_from)
)
SELECT customer_id, effective_from, list_filter([CASE WHEN first_name IS DISTINCT FROM p_first_name THEN 'first_name' END, CASE WHEN email IS DISTINCT FROM p_email THEN 'email' END, CASE WHEN city IS DISTINCT FROM p_city THEN 'city' END, CASE WHEN registration_date IS DISTINCT FROM p_registration_date THEN 'registration_date' END, CASE WHEN last_updated_ts IS DISTINCT FROM p_last_updated_ts THEN 'last_updated_ts' END], lambda x: x IS NOT NULL) AS changed_columns
FROM prev WHERE p_from IS NOT NULL
