SELECT role, code, count(*) AS flights, min(flight_date) AS first_date, max(flight_date) AS last_date
FROM (
    SELECT 'airline' AS role, airline_code AS code, * FROM checked WHERE bad_airline
    UNION ALL SELECT 'origin', origin_airport, * FROM checked WHERE bad_origin
    UNION ALL SELECT 'destination', destination_airport, * FROM checked WHERE bad_destination
)
WHERE copy_no = 1
GROUP BY ALL
