SELECT airline_code, airline_name, year, month,
    count(*) AS flights, sum(departure_delay) AS sum_departure_delay, sum(arrival_delay) AS sum_arrival_delay,
    sum(distance) AS sum_distance, sum(air_time) AS sum_air_time, sum(weather_delay) AS sum_weather_delay,
    sum(airline_delay) AS sum_airline_delay, avg(cancelled) AS cancellation_rate
FROM loaded
WHERE airline_code IN ('Q1', 'X2', 'Z6') AND year = 2015 AND month IN (1, 2, 7, 10)
GROUP BY ALL
