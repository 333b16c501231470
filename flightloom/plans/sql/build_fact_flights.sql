SELECT flight_id, date_id,
    (SELECT count(*)::INT FROM airports WHERE iata_code <= origin_airport) AS airport_dep_id,
    (SELECT count(*)::INT FROM airports WHERE iata_code <= destination_airport) AS airport_arr_id,
    (SELECT count(*)::INT FROM airlines WHERE iata_code <= airline_code) AS airline_id,
    airline_code, origin_airport, destination_airport,
    departure_delay, arrival_delay, distance, air_time, weather_delay, airline_delay, cancelled, 1 AS nb_vols
FROM loaded
