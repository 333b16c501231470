SELECT flight_id, nullif(airline_name, '') AS airline_name, nullif(o.airport_name, '') AS origin_airport,
    nullif(d.airport_name, '') AS destination_airport, departure_delay, arrival_delay, distance, air_time
FROM loaded
JOIN airports AS o ON o.iata_code = loaded.origin_airport
JOIN airports AS d ON d.iata_code = loaded.destination_airport
WHERE flight_id <= 100000
