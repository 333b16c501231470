SELECT flight_date, airline_code, count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancellations,
    avg(departure_delay) AS avg_departure_delay, avg(arrival_delay) AS avg_arrival_delay
FROM corrected
GROUP BY ALL
