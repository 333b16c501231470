SELECT chart, label, count(*) AS flights,
    avg(departure_delay) AS avg_departure_delay, avg(arrival_delay) AS avg_arrival_delay
FROM (
    SELECT 'weekday' AS chart, day_name AS label, * FROM loaded
    UNION ALL SELECT 'airline', airline_code, * FROM loaded
    UNION ALL SELECT 'distance', (floor(distance / 100) * 100)::BIGINT::VARCHAR, * FROM loaded
)
WHERE label IS NOT NULL
GROUP BY ALL
