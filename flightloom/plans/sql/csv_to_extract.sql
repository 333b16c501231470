SELECT row_number() OVER (ORDER BY file_name, row_no) AS flight_id, airline_name,
    o.airport_name AS origin_airport, d.airport_name AS destination_airport,
    coalesce(departure_delay, if(cancelled = 0, 0, NULL)) AS departure_delay,
    coalesce(arrival_delay, if(cancelled = 0, 0, NULL)) AS arrival_delay,
    distance,
    coalesce(air_time, if(cancelled = 0, 0, NULL)) AS air_time
FROM (
    SELECT *
    FROM csv_flights
    QUALIFY row_number() OVER (
        PARTITION BY year, month, day, airline_code, flight_number, origin_airport, destination_airport
        ORDER BY file_name, row_no
    ) = 1
) AS f
JOIN csv_airlines AS a ON a.iata_code = f.airline_code
JOIN csv_airports AS o ON o.iata_code = f.origin_airport
JOIN csv_airports AS d ON d.iata_code = f.destination_airport
WHERE year BETWEEN 1 AND 9999 AND try(make_date(year, month, day)) IS NOT NULL
    AND day_of_week BETWEEN 1 AND 7 AND cancelled IN (0, 1)
QUALIFY flight_id <= 100000
