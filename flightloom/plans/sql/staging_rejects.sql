SELECT table_name, file_name, row_no, reason, line_text FROM csv_rows WHERE reason IS NOT NULL
