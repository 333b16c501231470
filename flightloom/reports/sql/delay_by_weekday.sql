SELECT weekday AS day_of_week, day_name, count(*) AS flights,
    avg(departure_delay) AS avg_departure_delay, avg(arrival_delay) AS avg_arrival_delay
FROM loaded
GROUP BY weekday, day_name
