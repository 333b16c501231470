-- The declared CSV columns, by header.
csv_columns AS (
    SELECT table_name, unnest(string_split(headers, ' ')) AS header, kind, is_required, max_length
    FROM (VALUES
        ('airline', 'IATA_CODE', 'text', true, 5),
        ('airline', 'AIRLINE', 'text', true, 100),
        ('airport', 'IATA_CODE', 'text', true, 5),
        ('airport', 'AIRPORT', 'text', true, 150),
        ('airport', 'CITY', 'text', false, 100),
        ('airport', 'STATE COUNTRY', 'text', false, 50),
        ('airport', 'LATITUDE LONGITUDE', 'double', false, NULL),
        ('flight', 'YEAR MONTH DAY DAY_OF_WEEK', 'int', true, NULL),
        ('flight', 'AIRLINE ORIGIN_AIRPORT DESTINATION_AIRPORT', 'text', true, 5),
        ('flight', 'FLIGHT_NUMBER', 'bigint', false, NULL),
        ('flight', 'TAIL_NUMBER', 'text', false, 10),
        ('flight', 'CANCELLATION_REASON', 'text', false, 1),
        ('flight', 'SCHEDULED_DEPARTURE SCHEDULED_ARRIVAL DIVERTED CANCELLED', 'int', false, NULL),
        ('flight', 'DEPARTURE_TIME DEPARTURE_DELAY TAXI_OUT WHEELS_OFF SCHEDULED_TIME', 'double', false, NULL),
        ('flight', 'ELAPSED_TIME AIR_TIME DISTANCE WHEELS_ON TAXI_IN ARRIVAL_TIME', 'double', false, NULL),
        ('flight', 'ARRIVAL_DELAY AIR_SYSTEM_DELAY SECURITY_DELAY AIRLINE_DELAY', 'double', false, NULL),
        ('flight', 'LATE_AIRCRAFT_DELAY WEATHER_DELAY', 'double', false, NULL)
    ) AS declared(table_name, headers, kind, is_required, max_length)
),
-- Row 0 of a file is its header. The fields of a badly quoted line are null.
csv_lines AS (
    SELECT table_name, file_name, line_text,
        row_number() OVER (PARTITION BY table_name, file_name ORDER BY line_id) - 1 AS row_no,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM (
        SELECT 'airline' AS table_name, * FROM airline_lines
        UNION ALL SELECT 'airport', * FROM airport_lines
        UNION ALL SELECT 'flight', * FROM flight_lines
    )
    WHERE line_text <> ''
),
csv_cells AS (
    SELECT *, if(raw IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None'), NULL, raw) AS cell
    FROM (
        SELECT line.* EXCLUDE (fields), csv_columns.* EXCLUDE (table_name),
            list_position(head.fields, header) IS NULL AS lacks_header,
            coalesce(len(line.fields) > len(head.fields), true) AS is_malformed,
            line.fields[list_position(head.fields, header)] AS raw
        FROM csv_lines AS line
        JOIN csv_lines AS head USING (table_name, file_name)
        JOIN csv_columns USING (table_name)
        WHERE line.row_no > 0 AND head.row_no = 0
    )
),
csv_checked AS (
    SELECT table_name, file_name, row_no, line_text, map_from_entries(list((header, cell))) AS cells,
        CASE
            WHEN bool_or(lacks_header) THEN 'missing_header'
            WHEN bool_or(is_malformed) THEN 'malformed'
            WHEN bool_or(cell IS NOT NULL AND kind <> 'text' AND NOT coalesce(
                regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND CASE kind
                    WHEN 'double' THEN isfinite(try_cast(cell AS DOUBLE))
                    WHEN 'int' THEN try_cast(cell AS INT) = try_cast(cell AS DECIMAL(38, 18))
                    ELSE try_cast(cell AS BIGINT) = try_cast(cell AS DECIMAL(38, 18))
                END,
                false
            )) THEN 'bad_type'
            WHEN bool_or(is_required AND cell IS NULL) THEN 'null_required'
            WHEN bool_or(length(cell) > max_length) THEN 'too_long'
        END AS fault
    FROM csv_cells
    GROUP BY table_name, file_name, row_no, line_text
),
csv_rows AS (
    SELECT *,
        coalesce(fault, CASE WHEN table_name <> 'flight' AND row_number() OVER (
            PARTITION BY table_name, fault, cells['IATA_CODE'] ORDER BY file_name, row_no
        ) > 1 THEN 'duplicate_key' END) AS reason
    FROM csv_checked
),
csv_airlines AS (
    SELECT cells['IATA_CODE'] AS iata_code, cells['AIRLINE'] AS airline_name
    FROM csv_rows
    WHERE table_name = 'airline' AND reason IS NULL
),
csv_airports AS (
    SELECT cells['IATA_CODE'] AS iata_code, cells['AIRPORT'] AS airport_name, cells['CITY'] AS city,
        cells['STATE'] AS state, cells['COUNTRY'] AS country,
        try_cast(cells['LATITUDE'] AS DOUBLE) AS latitude, try_cast(cells['LONGITUDE'] AS DOUBLE) AS longitude
    FROM csv_rows
    WHERE table_name = 'airport' AND reason IS NULL
),
csv_flights AS (
    SELECT file_name, row_no,
        cells['YEAR']::INT AS year, cells['MONTH']::INT AS month, cells['DAY']::INT AS day,
        cells['DAY_OF_WEEK']::INT AS day_of_week, cells['AIRLINE'] AS airline_code,
        cells['FLIGHT_NUMBER']::BIGINT AS flight_number, cells['TAIL_NUMBER'] AS tail_number,
        cells['ORIGIN_AIRPORT'] AS origin_airport, cells['DESTINATION_AIRPORT'] AS destination_airport,
        cells['SCHEDULED_DEPARTURE']::INT AS scheduled_departure,
        cells['DEPARTURE_TIME']::DOUBLE AS departure_time, cells['DEPARTURE_DELAY']::DOUBLE AS departure_delay,
        cells['TAXI_OUT']::DOUBLE AS taxi_out, cells['WHEELS_OFF']::DOUBLE AS wheels_off,
        cells['SCHEDULED_TIME']::DOUBLE AS scheduled_time, cells['ELAPSED_TIME']::DOUBLE AS elapsed_time,
        cells['AIR_TIME']::DOUBLE AS air_time, cells['DISTANCE']::DOUBLE AS distance,
        cells['WHEELS_ON']::DOUBLE AS wheels_on, cells['TAXI_IN']::DOUBLE AS taxi_in,
        cells['SCHEDULED_ARRIVAL']::INT AS scheduled_arrival,
        cells['ARRIVAL_TIME']::DOUBLE AS arrival_time, cells['ARRIVAL_DELAY']::DOUBLE AS arrival_delay,
        coalesce(cells['DIVERTED']::INT, 0) AS diverted, coalesce(cells['CANCELLED']::INT, 0) AS cancelled,
        cells['CANCELLATION_REASON'] AS cancellation_reason,
        cells['AIR_SYSTEM_DELAY']::DOUBLE AS air_system_delay, cells['SECURITY_DELAY']::DOUBLE AS security_delay,
        cells['AIRLINE_DELAY']::DOUBLE AS airline_delay,
        cells['LATE_AIRCRAFT_DELAY']::DOUBLE AS late_aircraft_delay,
        cells['WEATHER_DELAY']::DOUBLE AS weather_delay
    FROM csv_rows
    WHERE table_name = 'flight' AND reason IS NULL
)
