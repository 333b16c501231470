SELECT * FROM csv_airlines
