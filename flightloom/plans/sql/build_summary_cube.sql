SELECT airline_code, origin_airport, year_month, is_weekend,
    count(*) AS flights, sum(departure_delay) AS sum_departure_delay, sum(arrival_delay) AS sum_arrival_delay,
    sum(distance) AS sum_distance, sum(air_time) AS sum_air_time, sum(weather_delay) AS sum_weather_delay,
    sum(airline_delay) AS sum_airline_delay, avg(cancelled) AS cancellation_rate
FROM loaded
GROUP BY CUBE (airline_code, origin_airport, year_month, is_weekend)
HAVING count(*) > 0
