SELECT flight_date + 1 AS first_date, next_date - 1 AS last_date, (next_date - flight_date - 1)::INT AS days
FROM (SELECT flight_date, lead(flight_date) OVER (ORDER BY flight_date) AS next_date FROM loaded)
WHERE next_date - flight_date > 1
