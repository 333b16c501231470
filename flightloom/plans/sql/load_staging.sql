SELECT table_name, count(row_no) AS rows_read, count(reason) AS rows_rejected,
    count(row_no) - count(reason) AS row_count,
    CASE WHEN table_name = 'airport' THEN (SELECT count(*) FROM csv_airports WHERE latitude IS NULL) END
        AS missing_gps
FROM (VALUES ('airline'), ('airport'), ('flight')) AS staged(table_name)
LEFT JOIN csv_rows USING (table_name)
GROUP BY table_name
