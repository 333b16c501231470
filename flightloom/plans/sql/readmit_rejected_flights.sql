WITH longer_list AS (SELECT iata_code FROM airports UNION SELECT iata_code FROM current_airport_updates)
SELECT src_seq,
    flight_date, airline_code, flight_number, origin_airport, destination_airport,
    departure_delay, arrival_delay, distance, air_time, weather_delay, airline_delay, cancelled
FROM filled
WHERE outcome = 'invalid' AND NOT bad_airline
    AND origin_airport IN (FROM longer_list) AND destination_airport IN (FROM longer_list)
    AND flight_date IS NOT NULL AND day_of_week BETWEEN 1 AND 7 AND cancelled IN (0, 1)
