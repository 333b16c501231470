SELECT role, iata_code, airport_name, city, state, latitude, longitude, count(*) AS flights
FROM (
    SELECT 'departure' AS role, origin_airport AS iata_code, * FROM loaded
    UNION ALL SELECT 'arrival', destination_airport, * FROM loaded
)
JOIN airports USING (iata_code)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
