SELECT
    CASE
        WHEN scheduled_departure = 2400 THEN 0
        WHEN scheduled_departure BETWEEN 0 AND 2359 AND scheduled_departure % 100 < 60
            THEN scheduled_departure // 100
    END AS departure_hour,
    count(*) AS flights,
    avg(departure_delay) AS avg_departure_delay, avg(arrival_delay) AS avg_arrival_delay,
    avg(cancelled) AS cancellation_rate
FROM loaded
GROUP BY ALL
