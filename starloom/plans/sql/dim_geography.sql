WITH geo AS (
    SELECT c.city_id, c.city_name, s.state_name, n.country_name
    FROM cities c JOIN states s ON c.state_id = s.state_id JOIN countries n ON s.country_id = n.country_id
)
SELECT * FROM geo
