SELECT level, year, month, day,
    count(*) AS flights, sum(departure_delay) AS sum_departure_delay, sum(arrival_delay) AS sum_arrival_delay,
    sum(distance) AS sum_distance, sum(air_time) AS sum_air_time, sum(weather_delay) AS sum_weather_delay,
    sum(airline_delay) AS sum_airline_delay, avg(cancelled) AS cancellation_rate,
    count(*) / sum(count(*)) OVER (PARTITION BY level) AS share_of_parent
FROM (
    SELECT 'day' AS level, * FROM loaded WHERE year = 2015 AND month = 2
    UNION ALL SELECT 'month', * REPLACE (NULL AS day) FROM loaded WHERE year = 2015
)
GROUP BY level, year, month, day
