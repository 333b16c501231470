WITH attributes AS (
    SELECT src_seq,
        unnest([
            'date', 'route', 'day_of_week', 'airline_code', 'flight_number', 'tail_number', 'scheduled_departure', 'distance'
        ]) AS name,
        unnest([
            concat_ws(' ', year, month, day), hex(origin_airport) || ' ' || hex(destination_airport), day_of_week::VARCHAR,
            airline_code, flight_number::VARCHAR, tail_number, scheduled_departure::VARCHAR, (distance + 0)::VARCHAR
        ]) AS value
    FROM flights
),
cells AS (
    SELECT a.name AS determinant, b.name AS dependent, a.value, b.value AS other, count(a.value || b.value) AS n
    FROM attributes a JOIN attributes b ON a.src_seq = b.src_seq AND a.name <> b.name
    GROUP BY ALL
),
determinants AS (
    SELECT determinant, dependent, value, sum(n) AS total, max(n) AS most, count(*) FILTER (n > 0) AS kinds
    FROM cells
    GROUP BY ALL
)
SELECT determinant, dependent, CAST(sum(total) AS BIGINT) AS rows_compared, count(*) FILTER (kinds > 0) AS determinant_values,
    count(*) FILTER (kinds > 1) AS conflicting_values, CAST(sum(total - most) AS BIGINT) AS violating_rows
FROM determinants
GROUP BY ALL
