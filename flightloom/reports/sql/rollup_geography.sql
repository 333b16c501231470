SELECT role,
    CASE grouping(country, state, city, iata_code)
        WHEN 0 THEN 'airport' WHEN 1 THEN 'city' WHEN 3 THEN 'state' WHEN 7 THEN 'country' ELSE 'all'
    END AS level,
    country, state, city, iata_code,
    count(*) AS flights, sum(departure_delay) AS sum_departure_delay, sum(arrival_delay) AS sum_arrival_delay,
    sum(distance) AS sum_distance, sum(air_time) AS sum_air_time, sum(weather_delay) AS sum_weather_delay,
    sum(airline_delay) AS sum_airline_delay, avg(cancelled) AS cancellation_rate
FROM (
    SELECT 'departure' AS role, origin_airport AS iata_code, * FROM loaded
    UNION ALL SELECT 'arrival', destination_airport, * FROM loaded
)
JOIN airports USING (iata_code)
GROUP BY role, ROLLUP (country, state, city, iata_code)
