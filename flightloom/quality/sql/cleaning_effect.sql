SELECT stage, count(src_seq) AS flights,
    avg(departure_delay) AS avg_departure_delay, avg(arrival_delay) AS avg_arrival_delay,
    avg(air_time) AS avg_air_time, avg((cancelled = 1)::INT) AS cancellation_rate
FROM (VALUES ('raw'), ('deduplicated'), ('validated'), ('filled')) AS stages(stage)
LEFT JOIN (
    SELECT 'raw' AS stage, * FROM outcomes
    UNION ALL SELECT 'deduplicated', * FROM outcomes WHERE outcome <> 'duplicate'
    UNION ALL SELECT 'validated', * FROM accepted
    UNION ALL SELECT 'filled', * FROM filled WHERE outcome = 'loaded'
) USING (stage)
GROUP BY stage
