WITH RECURSIVE clock AS (SELECT minute // 60 * 100 + minute % 60 AS hhmm, minute FROM range(1441) AS day(minute)),
legs AS (
    SELECT flight_date, origin_airport, destination_airport, scheduled_arrival,
        d.minute AS leaves, a.minute AS arrives
    FROM loaded
    JOIN clock AS d ON d.hhmm = scheduled_departure
    JOIN clock AS a ON a.hhmm = scheduled_arrival
    WHERE cancelled = 0 AND scheduled_arrival > scheduled_departure
),
trips AS (
    SELECT flight_date, destination_airport AS iata_code, scheduled_arrival, arrives, 1 AS leg_count
    FROM legs
    WHERE origin_airport = 'QHB'
    UNION
    SELECT legs.flight_date, legs.destination_airport, legs.scheduled_arrival, legs.arrives, leg_count + 1
    FROM trips
    JOIN legs ON legs.flight_date = trips.flight_date AND origin_airport = iata_code
        AND leaves >= trips.arrives + 30
)
SELECT flight_date, iata_code, min(scheduled_arrival) AS earliest_arrival, min(leg_count) AS fewest_legs
FROM trips
WHERE iata_code <> 'QHB'
GROUP BY ALL
