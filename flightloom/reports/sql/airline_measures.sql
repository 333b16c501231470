SELECT CASE grouping(airline_name, airline_code) WHEN 0 THEN 'code' WHEN 1 THEN 'name' ELSE 'all' END AS level,
    airline_name, airline_code,
    count(*) AS flights, sum(departure_delay) AS sum_departure_delay, sum(arrival_delay) AS sum_arrival_delay,
    sum(distance) AS sum_distance, sum(air_time) AS sum_air_time, sum(weather_delay) AS sum_weather_delay,
    sum(airline_delay) AS sum_airline_delay, avg(cancelled) AS cancellation_rate
FROM loaded
GROUP BY ROLLUP (airline_name, airline_code)
HAVING count(*) > 0
