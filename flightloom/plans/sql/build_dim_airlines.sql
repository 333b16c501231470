SELECT CAST(row_number() OVER (ORDER BY iata_code) AS INT) AS airline_id, * FROM airlines
