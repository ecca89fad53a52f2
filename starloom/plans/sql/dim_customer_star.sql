WITH geo AS (
    SELECT c.city_id, c.city_name, s.state_name, n.country_name
    FROM cities c JOIN states s ON c.state_id = s.state_id JOIN countries n ON s.country_id = n.country_id
)
SELECT c.customer_id, c.customer_name, c.email, c.phone, c.registration_date, g.city_name, g.state_name, g.country_name
FROM customers c JOIN geo g ON c.city_id = g.city_id
