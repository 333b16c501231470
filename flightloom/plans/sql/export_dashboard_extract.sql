SELECT flight_id, flight_date, is_weekend,
    nullif(airline_code, '') AS airline_code, nullif(airline_name, '') AS airline_name,
    nullif(o.iata_code, '') AS origin_code, nullif(o.airport_name, '') AS origin_name,
    nullif(o.state, '') AS origin_state, o.latitude AS origin_latitude, o.longitude AS origin_longitude,
    nullif(d.iata_code, '') AS destination_code, nullif(d.airport_name, '') AS destination_name,
    nullif(d.state, '') AS destination_state, d.latitude AS destination_latitude,
    d.longitude AS destination_longitude,
    departure_delay, arrival_delay, distance, air_time, weather_delay, airline_delay, cancelled
FROM loaded
JOIN airports AS o ON o.iata_code = loaded.origin_airport
JOIN airports AS d ON d.iata_code = loaded.destination_airport
