SELECT
    CASE grouping(year, quarter, month, day)
        WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' WHEN 7 THEN 'year' ELSE 'all'
    END AS level,
    year, quarter, month, day,
    count(*) AS flights, sum(departure_delay) AS sum_departure_delay, sum(arrival_delay) AS sum_arrival_delay,
    sum(distance) AS sum_distance, sum(air_time) AS sum_air_time, sum(weather_delay) AS sum_weather_delay,
    sum(airline_delay) AS sum_airline_delay, avg(cancelled) AS cancellation_rate
FROM (SELECT *, quarter(flight_date)::INT AS quarter FROM loaded)
GROUP BY ROLLUP (year, quarter, month, day)
HAVING count(*) > 0
