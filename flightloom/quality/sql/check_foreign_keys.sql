SELECT report_id, 'date_id' AS foreign_key FROM reports ANTI JOIN calendar USING (flight_date)
UNION ALL SELECT report_id, 'airline_id' FROM reports ANTI JOIN airlines ON iata_code = airline_code
UNION ALL SELECT report_id, 'airport_dep_id' FROM reports ANTI JOIN airports ON iata_code = origin_airport
UNION ALL SELECT report_id, 'airport_arr_id' FROM reports ANTI JOIN airports ON iata_code = destination_airport
