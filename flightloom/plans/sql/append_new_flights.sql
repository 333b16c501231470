SELECT (SELECT count(*) FROM loaded) + row_number() OVER (ORDER BY report_id) AS flight_id, report_id,
    flight_date, airline_code, flight_number, origin_airport, destination_airport,
    departure_delay, arrival_delay, distance, air_time, weather_delay, airline_delay, cancelled
FROM (
    SELECT *
    FROM usable_reports
    QUALIFY report_id = min(report_id) OVER (
        PARTITION BY year, month, day, airline_code, flight_number, origin_airport, destination_airport
    )
) AS r
WHERE NOT EXISTS (
    SELECT 1
    FROM loaded AS f
    WHERE f.flight_date = r.flight_date AND f.airline_code = r.airline_code
        AND f.flight_number IS NOT DISTINCT FROM r.flight_number
        AND f.origin_airport = r.origin_airport AND f.destination_airport = r.destination_airport
)
