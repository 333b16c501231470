SELECT DISTINCT origin_airport, flight_date,
    count(*) OVER (PARTITION BY origin_airport, flight_date) AS flights,
    count(*) OVER seven_days AS flights_7d,
    avg(departure_delay) OVER seven_days AS avg_departure_delay_7d,
    avg(cancelled) OVER seven_days AS cancellation_rate_7d
FROM loaded
WINDOW seven_days AS (PARTITION BY origin_airport ORDER BY flight_date RANGE INTERVAL 6 DAYS PRECEDING)
