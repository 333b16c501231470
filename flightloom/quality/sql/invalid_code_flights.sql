SELECT src_seq, airline_code, origin_airport, destination_airport, bad_airline, bad_origin, bad_destination
FROM outcomes
WHERE outcome = 'invalid'
