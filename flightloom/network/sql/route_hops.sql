WITH RECURSIVE links AS (
    SELECT DISTINCT airline_code, origin_airport, destination_airport FROM loaded WHERE cancelled = 0
),
paths(airline_code, origin_airport, destination_airport, hops)
    USING KEY (airline_code, origin_airport, destination_airport) AS (
    SELECT *, 1 FROM links
    UNION ALL
    SELECT DISTINCT paths.airline_code, paths.origin_airport, links.destination_airport, paths.hops + 1
    FROM paths
    JOIN links ON links.airline_code = paths.airline_code AND links.origin_airport = paths.destination_airport
    ANTI JOIN recurring.paths AS known ON known.airline_code = paths.airline_code
        AND known.origin_airport = paths.origin_airport AND known.destination_airport = links.destination_airport
)
SELECT * FROM paths WHERE origin_airport <> destination_airport
