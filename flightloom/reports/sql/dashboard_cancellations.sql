SELECT chart, label, count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancellations,
    avg(cancelled) AS cancellation_rate,
    rank() OVER (PARTITION BY chart ORDER BY avg(cancelled) DESC) = 1 AS is_peak
FROM (
    SELECT 'airline' AS chart, airline_code AS label, cancelled FROM loaded
    UNION ALL SELECT 'month', year_month, cancelled FROM loaded
)
GROUP BY chart, label
