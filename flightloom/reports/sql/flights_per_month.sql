SELECT year, month, monthname(flight_date) AS month_name, count(*) AS flights
FROM loaded
GROUP BY ALL
