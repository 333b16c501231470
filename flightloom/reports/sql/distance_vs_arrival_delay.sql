SELECT distance, count(*) AS flights, avg(arrival_delay) AS avg_arrival_delay
FROM loaded
WHERE distance IS NOT NULL AND arrival_delay IS NOT NULL
GROUP BY distance
