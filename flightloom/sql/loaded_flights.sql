-- Every staged record, with its date if real, its rank among its copies, and which checks it passes.
checked AS (
    SELECT *,
        CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS flight_date,
        row_number() OVER (
            PARTITION BY year, month, day, airline_code, flight_number, origin_airport, destination_airport
            ORDER BY src_seq
        ) AS copy_no,
        airline_code NOT IN (SELECT iata_code FROM airlines) AS bad_airline,
        origin_airport NOT IN (SELECT iata_code FROM airports) AS bad_origin,
        destination_airport NOT IN (SELECT iata_code FROM airports) AS bad_destination
    FROM flights
),
outcomes AS (
    SELECT *,
        CASE
            WHEN copy_no > 1 THEN 'duplicate'
            WHEN bad_airline OR bad_origin OR bad_destination THEN 'invalid'
            WHEN flight_date IS NULL OR day_of_week NOT BETWEEN 1 AND 7 OR cancelled NOT IN (0, 1) THEN 'broken'
            ELSE 'loaded'
        END AS outcome
    FROM checked
),
calendar AS (
    SELECT CAST(row_number() OVER (ORDER BY flight_date) AS INT) AS date_id, flight_date,
        day_of_week AS weekday,
        -- 1 January 2024 was a Monday.
        dayname(make_date(2024, 1, day_of_week)) AS day_name,
        day_of_week >= 6 AS is_weekend
    FROM (
        SELECT flight_date, day_of_week
        FROM checked
        WHERE flight_date IS NOT NULL AND day_of_week BETWEEN 1 AND 7
        GROUP BY flight_date, day_of_week
        QUALIFY row_number() OVER (PARTITION BY flight_date ORDER BY count(*) DESC, day_of_week) = 1
    )
),
accepted AS (SELECT * FROM outcomes WHERE outcome = 'loaded'),
filled AS (
    SELECT * REPLACE (
        coalesce(departure_delay, if(cancelled = 0, 0, NULL)) AS departure_delay,
        coalesce(arrival_delay, if(cancelled = 0, 0, NULL)) AS arrival_delay,
        coalesce(air_time, if(cancelled = 0, 0, NULL)) AS air_time,
        coalesce(weather_delay, if(cancelled = 0, 0, NULL)) AS weather_delay,
        coalesce(airline_delay, if(cancelled = 0, 0, NULL)) AS airline_delay
    )
    FROM outcomes
),
loaded AS (
    SELECT filled.*, calendar.* EXCLUDE (flight_date), airline_name,
        row_number() OVER (ORDER BY src_seq) AS flight_id,
        printf('%04d-%02d', year, month) AS year_month
    FROM filled
    JOIN calendar USING (flight_date)
    JOIN airlines ON iata_code = airline_code
    WHERE outcome = 'loaded'
),
-- Each report of the feed once, with NaN as null and an unset cancelled flag as 0.
reports AS (
    SELECT DISTINCT * REPLACE (
        if(isnan(departure_delay), NULL, departure_delay) AS departure_delay,
        if(isnan(arrival_delay), NULL, arrival_delay) AS arrival_delay,
        if(isnan(distance), NULL, distance) AS distance,
        if(isnan(air_time), NULL, air_time) AS air_time,
        if(isnan(weather_delay), NULL, weather_delay) AS weather_delay,
        if(isnan(airline_delay), NULL, airline_delay) AS airline_delay,
        coalesce(cancelled, 0) AS cancelled
    ),
        CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS flight_date,
        coalesce(
            airline_code IN (SELECT iata_code FROM airlines)
            AND origin_airport IN (SELECT iata_code FROM airports)
            AND destination_airport IN (SELECT iata_code FROM airports),
            false
        ) AS is_listed
    FROM flight_feed
),
usable_reports AS (
    SELECT * REPLACE (
        coalesce(departure_delay, if(cancelled = 0, 0, NULL)) AS departure_delay,
        coalesce(arrival_delay, if(cancelled = 0, 0, NULL)) AS arrival_delay,
        coalesce(air_time, if(cancelled = 0, 0, NULL)) AS air_time,
        coalesce(weather_delay, if(cancelled = 0, 0, NULL)) AS weather_delay,
        coalesce(airline_delay, if(cancelled = 0, 0, NULL)) AS airline_delay
    )
    FROM reports
    WHERE is_listed AND flight_date IS NOT NULL AND day_of_week BETWEEN 1 AND 7 AND cancelled IN (0, 1)
),
current_reports AS (
    SELECT *
    FROM usable_reports
    QUALIFY row_number() OVER (
        PARTITION BY flight_date, airline_code, flight_number, origin_airport, destination_airport
        ORDER BY reported_at DESC, report_id DESC
    ) = 1
),
-- The loaded flights with the current reports laid over them.
corrected AS (
    SELECT *,
        CASE WHEN report_id IS NULL THEN 'kept' WHEN count(*) OVER flight = 2 THEN 'updated' ELSE 'inserted' END
            AS action
    FROM (SELECT * FROM loaded UNION ALL BY NAME SELECT * FROM current_reports)
    WINDOW flight AS (PARTITION BY flight_date, airline_code, flight_number, origin_airport, destination_airport)
    QUALIFY report_id IS NOT NULL OR count(*) OVER flight = 1
),
current_airport_updates AS (
    SELECT * EXCLUDE (change_id, changed_at)
    FROM airport_updates
    WHERE length(iata_code) <= 5 AND length(airport_name) <= 150 AND coalesce(length(city), 0) <= 100
        AND coalesce(length(state), 0) <= 50 AND coalesce(length(country), 0) <= 50
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY changed_at DESC, change_id DESC) = 1
)
