WITH dated AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(epoch(reported_at) / 86400) AS INT) AS issued FROM usable_reports
),
as_they_stood AS (
    SELECT year, month, as_of_date, cancelled, departure_delay
    FROM (SELECT * FROM loaded UNION ALL BY NAME SELECT * FROM dated)
    JOIN (SELECT DISTINCT year, month, issued AS as_of_date FROM dated) USING (year, month)
    WHERE coalesce(issued <= as_of_date, true)
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, flight_date, airline_code, flight_number, origin_airport, destination_airport
        ORDER BY reported_at DESC NULLS LAST, report_id DESC
    ) = 1
)
SELECT year, month, as_of_date, count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancellations,
    avg(departure_delay) AS avg_departure_delay
FROM as_they_stood
GROUP BY ALL
