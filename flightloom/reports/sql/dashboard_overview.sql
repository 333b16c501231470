SELECT 'kpi' AS chart, 'flights' AS label, count(*)::DOUBLE AS value FROM loaded
UNION ALL SELECT 'kpi', 'avg_departure_delay', avg(departure_delay) FROM loaded
UNION ALL SELECT 'kpi', 'cancellation_rate', avg(cancelled) FROM loaded
UNION ALL SELECT 'kpi', 'airlines', count(*) FROM airlines
UNION ALL SELECT 'airline_flights', airline_code, count(*) FROM loaded GROUP BY airline_code
UNION ALL SELECT 'airline_departure_delay', airline_code, avg(departure_delay) FROM loaded GROUP BY airline_code
UNION ALL SELECT 'month_flights', year_month, count(*) FROM loaded GROUP BY year_month
UNION ALL
SELECT 'airport_flights', origin_airport, count(*)
FROM loaded
JOIN airports ON iata_code = origin_airport
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY origin_airport
