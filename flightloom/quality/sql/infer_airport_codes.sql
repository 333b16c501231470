WITH ends AS (
    SELECT airline_code, flight_number, 'origin' AS role, origin_airport AS code FROM flights
    UNION SELECT airline_code, flight_number, 'destination', destination_airport FROM flights
),
tally AS (
    SELECT unknown.code AS numeric_code, known.code AS iata_code, count(known.code) AS votes
    FROM ends AS unknown
    LEFT JOIN (SELECT * FROM ends WHERE code IN (SELECT iata_code FROM airports)) AS known
        USING (airline_code, flight_number, role)
    WHERE regexp_full_match(unknown.code, '[0-9]{5}') AND unknown.code NOT IN (SELECT iata_code FROM airports)
    GROUP BY ALL
)
SELECT *, CAST(sum(votes) OVER (PARTITION BY numeric_code) AS BIGINT) AS total_votes
FROM tally
QUALIFY row_number() OVER (PARTITION BY numeric_code ORDER BY votes DESC, iata_code) = 1
