SELECT airline_code, airline_name, count(*) AS flights, count(arrival_delay) AS measured_flights,
    avg(arrival_delay) AS avg_arrival_delay
FROM loaded
GROUP BY ALL
