SELECT min(src_seq) AS kept_src_seq,
    year, month, day, airline_code, flight_number, origin_airport, destination_airport,
    max(src_seq) AS last_src_seq, count(*) - 1 AS surplus_rows,
    count(DISTINCT row(*COLUMNS(* EXCLUDE (src_seq)))) AS versions
FROM flights
GROUP BY year, month, day, airline_code, flight_number, origin_airport, destination_airport
HAVING count(*) > 1
