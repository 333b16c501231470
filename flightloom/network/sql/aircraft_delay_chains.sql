WITH linked AS (
    SELECT *, row_number() OVER rotation AS leg_no,
        lag(destination_airport) OVER rotation = origin_airport AND lag(arrival_delay) OVER rotation >= 15
            AND departure_delay >= 15 AS follows
    FROM loaded
    WHERE cancelled = 0 AND tail_number IS NOT NULL AND scheduled_departure IS NOT NULL
    WINDOW rotation AS (PARTITION BY tail_number, flight_date ORDER BY scheduled_departure, src_seq)
),
chained AS (
    SELECT *, max(if(follows, NULL, leg_no)) OVER (PARTITION BY tail_number, flight_date ORDER BY leg_no) AS chain
    FROM linked
)
SELECT arg_min(src_seq, leg_no) AS first_src_seq, tail_number, flight_date,
    arg_min(origin_airport, leg_no) AS first_airport, count(*) AS legs,
    sum(departure_delay) AS sum_departure_delay
FROM chained
GROUP BY tail_number, flight_date, chain
HAVING count(*) > 1
