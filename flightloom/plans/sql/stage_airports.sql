SELECT * FROM csv_airports
