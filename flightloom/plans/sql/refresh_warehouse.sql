SELECT 'rows_read' AS figure, count(*) AS row_count FROM flights
UNION ALL SELECT 'duplicates_removed', count(*) FROM outcomes WHERE outcome = 'duplicate'
UNION ALL SELECT 'invalid_removed', count(*) FROM outcomes WHERE outcome = 'invalid'
UNION ALL SELECT 'broken_removed', count(*) FROM outcomes WHERE outcome = 'broken'
UNION ALL SELECT 'fact_flights', count(*) FROM loaded
UNION ALL SELECT 'dim_date', count(*) FROM calendar
UNION ALL SELECT 'dim_airlines', count(*) FROM airlines
UNION ALL SELECT 'dim_airports', count(*) FROM airports
