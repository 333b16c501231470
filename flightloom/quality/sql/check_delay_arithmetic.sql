WITH clocked AS (
    SELECT src_seq, 'departure' AS rule, departure_delay AS delay, scheduled_departure AS planned,
        departure_time AS actual
    FROM flights
    UNION ALL SELECT src_seq, 'arrival', arrival_delay, scheduled_arrival, arrival_time FROM flights
),
clock AS (SELECT minute // 60 * 100 + minute % 60 AS hhmm, minute FROM range(1441) AS day(minute)),
differences AS (
    SELECT src_seq, rule, delay - (a.minute - p.minute) AS difference
    FROM clocked
    JOIN clock AS p ON p.hhmm = planned
    JOIN clock AS a ON a.hhmm = actual
)
SELECT *
FROM (
    SELECT src_seq, rule, abs(difference - 1440 * round(difference / 1440)) AS gap_minutes FROM differences
    UNION ALL SELECT src_seq, 'elapsed', abs(elapsed_time - (taxi_out + air_time + taxi_in)) FROM flights
    UNION ALL
    SELECT src_seq, 'causes',
        abs(arrival_delay - (air_system_delay + security_delay + airline_delay + late_aircraft_delay + weather_delay))
    FROM flights
)
WHERE gap_minutes > 0.5
