SELECT slice, year, month,
    count(*) AS flights, sum(departure_delay) AS sum_departure_delay, sum(arrival_delay) AS sum_arrival_delay,
    sum(distance) AS sum_distance, sum(air_time) AS sum_air_time, sum(weather_delay) AS sum_weather_delay,
    sum(airline_delay) AS sum_airline_delay, avg(cancelled) AS cancellation_rate
FROM (
    SELECT 'airline' AS slice, * FROM loaded WHERE airline_code = 'Q1'
    UNION ALL SELECT 'departure_airport', * FROM loaded WHERE origin_airport = 'QHB'
    UNION ALL SELECT 'arrival_airport', * FROM loaded WHERE destination_airport = 'QHB'
    UNION ALL SELECT 'weekend', * FROM loaded WHERE is_weekend
)
GROUP BY ALL
