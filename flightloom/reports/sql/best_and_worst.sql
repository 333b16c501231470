WITH candidates AS (
    SELECT 'airline' AS subject, airline_name AS label, avg(departure_delay) AS value
    FROM loaded
    GROUP BY airline_code, airline_name
    UNION ALL SELECT 'month', year_month, avg(cancelled) FROM loaded GROUP BY year_month
    UNION ALL SELECT 'weekday', day_name, avg(departure_delay) FROM loaded GROUP BY day_name
)
SELECT 'best_' || subject AS finding, label, value
FROM candidates
WHERE value IS NOT NULL AND subject <> 'weekday'
QUALIFY row_number() OVER (PARTITION BY subject ORDER BY value, label) = 1
UNION ALL
SELECT 'worst_' || subject, label, value
FROM candidates
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subject ORDER BY value DESC, label) = 1
