SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, airline_name, airline_code) AS INT) AS position,
    airline_code, airline_name, count(*) AS flights
FROM loaded
GROUP BY airline_code, airline_name
QUALIFY position <= 10
