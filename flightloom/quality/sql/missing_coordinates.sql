SELECT iata_code, airport_name,
    (SELECT count(*) FROM loaded WHERE origin_airport = iata_code) AS departures,
    (SELECT count(*) FROM loaded WHERE destination_airport = iata_code) AS arrivals
FROM airports
WHERE latitude IS NULL
