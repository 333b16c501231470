SELECT (SELECT count(*) FROM flights) AS raw_flights, count(*) AS loaded_flights,
    avg(departure_delay) AS avg_departure_delay, avg(cancelled) AS cancellation_rate,
    (SELECT count(*) FROM airlines) AS airlines, (SELECT count(*) FROM airports) AS airports
FROM loaded
