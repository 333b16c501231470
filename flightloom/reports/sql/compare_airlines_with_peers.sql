WITH measured AS (
    SELECT flight_id, airline_code, origin_airport, flight_date,
        unnest(['departure_delay', 'arrival_delay', 'cancelled']) AS measure,
        unnest([departure_delay, arrival_delay, cancelled]) AS value
    FROM loaded
),
with_peers AS (
    SELECT own.flight_id, own.airline_code, own.measure, own.value, avg(peer.value) AS peers
    FROM measured own
    LEFT JOIN measured peer
        ON peer.origin_airport = own.origin_airport AND peer.flight_date = own.flight_date AND peer.measure = own.measure
        AND peer.airline_code <> own.airline_code
    GROUP BY ALL
)
SELECT airline_code, measure, count(value) AS measured_flights, count(value + peers) AS compared_flights,
    avg(value) FILTER (peers IS NOT NULL) AS own_average, avg(peers) FILTER (value IS NOT NULL) AS peer_average
FROM with_peers
GROUP BY ALL
