SELECT table_name, selection, row_id, departure_delay, arrival_delay, cancelled
FROM (
    SELECT *, unnest(['date', 'airline', 'origin', 'destination', 'cancelled']) AS selection,
        unnest([
            (year, month, day) = (2015, 2, 9), airline_code = 'Z9', origin_airport = 'QHB', destination_airport = 'QHB',
            cancelled = 1 AND table_name = 'fact_flights'
        ]) AS fits
    FROM (
        SELECT *, 'flight' AS table_name, src_seq AS row_id FROM flights
        UNION ALL BY NAME
        SELECT *, 'fact_flights' AS table_name, flight_id AS row_id FROM loaded
    )
)
WHERE fits
