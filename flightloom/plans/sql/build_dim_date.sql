SELECT date_id, year(flight_date)::INT AS year, quarter(flight_date)::INT AS quarter,
    month(flight_date)::INT AS month, monthname(flight_date) AS month_name, week(flight_date)::INT AS week,
    day(flight_date)::INT AS day, weekday AS day_of_week, day_name, is_weekend
FROM calendar
