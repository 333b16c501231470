SELECT o.country AS origin_country, o.state AS origin_state,
    d.country AS destination_country, d.state AS destination_state,
    count(*) AS flights, avg(arrival_delay) AS avg_arrival_delay, avg(cancelled) AS cancellation_rate
FROM loaded
JOIN airports AS o ON o.iata_code = loaded.origin_airport
JOIN airports AS d ON d.iata_code = loaded.destination_airport
GROUP BY ALL
