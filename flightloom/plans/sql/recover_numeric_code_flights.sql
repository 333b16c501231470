WITH slots AS (
    SELECT DISTINCT airline_code, flight_number, unnest([1, 2]) AS role, unnest([origin_airport, destination_airport]) AS code
    FROM flights
    WHERE flight_number IS NOT NULL
),
numbered AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS own_slots
    FROM slots
    WHERE regexp_full_match(code, '[0-9]{5}') AND code NOT IN (SELECT iata_code FROM airports)
),
replacements AS (
    SELECT numbered.code, slots.code AS airport
    FROM numbered JOIN slots USING (airline_code, flight_number, role)
    WHERE slots.code IN (SELECT iata_code FROM airports)
    GROUP BY numbered.code, slots.code
    HAVING 2 * count(*) > max(own_slots)
    QUALIFY count(*) OVER (PARTITION BY numbered.code) = 1
),
recoded AS (
    SELECT filled.* REPLACE (
        coalesce(o.airport, origin_airport) AS origin_airport, coalesce(d.airport, destination_airport) AS destination_airport
    )
    FROM filled
    LEFT JOIN replacements o ON o.code = origin_airport
    LEFT JOIN replacements d ON d.code = destination_airport
),
unknown AS (
    SELECT *
    FROM recoded
    WINDOW flight AS (PARTITION BY year, month, day, airline_code, flight_number, origin_airport, destination_airport)
    QUALIFY src_seq = min(src_seq) OVER flight AND NOT bool_or(outcome = 'loaded') OVER flight
)
SELECT (SELECT count(*) FROM accepted) + row_number() OVER (ORDER BY src_seq) AS flight_id, src_seq,
    flight_date, airline_code, flight_number, origin_airport, destination_airport,
    departure_delay, arrival_delay, distance, air_time, weather_delay, airline_delay, cancelled
FROM unknown
WHERE NOT bad_airline
    AND origin_airport IN (SELECT iata_code FROM airports) AND destination_airport IN (SELECT iata_code FROM airports)
    AND flight_date IS NOT NULL AND day_of_week BETWEEN 1 AND 7 AND cancelled IN (0, 1)
