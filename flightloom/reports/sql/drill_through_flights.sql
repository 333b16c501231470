SELECT flight_id, flight_date, airline_name, iata_code AS destination_code, airport_name AS destination_name,
    departure_delay, arrival_delay, cancelled
FROM loaded
JOIN airports ON iata_code = destination_airport
WHERE origin_airport = 'QHB' AND year_month = '2015-02'
