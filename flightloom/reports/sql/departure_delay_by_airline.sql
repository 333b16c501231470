SELECT airline_code, airline_name, count(*) AS flights, count(departure_delay) AS measured_flights,
    avg(departure_delay) AS avg_departure_delay
FROM loaded
GROUP BY ALL
