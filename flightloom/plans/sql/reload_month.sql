SELECT year, month, count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancellations,
    sum(departure_delay) AS sum_departure_delay
FROM (
    SELECT * FROM loaded WHERE (year, month) <> (2015, 3)
    UNION ALL BY NAME
    SELECT * FROM current_reports WHERE (year, month) = (2015, 3)
)
GROUP BY ALL
