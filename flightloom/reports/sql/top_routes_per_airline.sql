SELECT airline_code,
    CAST(row_number() OVER (
        PARTITION BY airline_code ORDER BY count(*) DESC, origin_airport, destination_airport
    ) AS INT) AS position,
    origin_airport, destination_airport,
    count(*) AS flights, avg(arrival_delay) AS avg_arrival_delay, avg(cancelled) AS cancellation_rate
FROM loaded
GROUP BY airline_code, origin_airport, destination_airport
QUALIFY position <= 5
