WITH daily AS (
    SELECT iata_code, airport_name, city, state, country,
        if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude,
        DATE '1970-01-01' + CAST(floor(epoch(changed_at) / 86400) AS INT) AS valid_from
    FROM airport_updates
    WHERE length(iata_code) <= 5 AND length(airport_name) <= 150 AND coalesce(length(city), 0) <= 100
        AND coalesce(length(state), 0) <= 50 AND coalesce(length(country), 0) <= 50
    QUALIFY row_number() OVER (PARTITION BY iata_code, valid_from ORDER BY changed_at DESC, change_id DESC) = 1
),
changes AS (
    SELECT *, (airport_name, city, state, country, latitude, longitude) AS attributes
    FROM (SELECT * FROM airports UNION ALL BY NAME SELECT * FROM daily)
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY iata_code ORDER BY valid_from NULLS FIRST)
),
versions AS (
    SELECT iata_code, CAST(row_number() OVER in_time AS INT) AS version, valid_from, lead(valid_from) OVER in_time AS valid_to,
        airport_name, city, state, country, latitude, longitude
    FROM changes
    WINDOW in_time AS (PARTITION BY iata_code ORDER BY valid_from NULLS FIRST)
),
ends AS (
    SELECT flight_date, unnest([true, false]) AS departs, unnest([origin_airport, destination_airport]) AS code FROM accepted
)
SELECT versions.*, count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals
FROM versions
LEFT JOIN ends ON code = iata_code AND coalesce(flight_date >= valid_from, true) AND coalesce(flight_date < valid_to, true)
GROUP BY ALL
