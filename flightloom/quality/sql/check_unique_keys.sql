SELECT *
FROM (
    SELECT 'date' AS rule, concat_ws('-', year, month, day) AS key_text,
        count(DISTINCT day_of_week) AS occurrences
    FROM flights
    GROUP BY year, month, day
    UNION ALL SELECT 'airport_code', iata_code, count(iata_code) FROM airport_updates GROUP BY iata_code
    UNION ALL SELECT 'report_id', report_id::VARCHAR, count(*) FROM flight_feed GROUP BY report_id
)
WHERE occurrences > 1
