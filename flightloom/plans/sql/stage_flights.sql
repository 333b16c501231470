SELECT * FROM csv_flights
