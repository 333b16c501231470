SELECT 'airline' AS table_name, count(*) AS row_count FROM airlines
UNION ALL SELECT 'airport', count(*) FROM airports
UNION ALL SELECT 'flight', count(*) FROM flights
