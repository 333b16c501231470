SELECT *, count(*) OVER flight AS copies
FROM flights
WINDOW flight AS (
    PARTITION BY year, month, day, airline_code, flight_number, origin_airport, destination_airport
)
QUALIFY src_seq = min(src_seq) OVER flight
