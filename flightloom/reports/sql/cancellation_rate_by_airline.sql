SELECT airline_code, airline_name, count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancellations,
    avg(cancelled) AS cancellation_rate
FROM loaded
GROUP BY ALL
