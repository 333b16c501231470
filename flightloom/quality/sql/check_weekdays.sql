SELECT flight_date, day_of_week, isodow(flight_date)::INT AS calendar_weekday, count(*) AS records,
    day_of_week = weekday AS in_dimension
FROM checked
JOIN calendar USING (flight_date)
WHERE day_of_week <> isodow(flight_date)
GROUP BY ALL
