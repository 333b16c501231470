SELECT report_id, column_name, 'not_null' AS rule, NULL::INT AS actual_length
FROM (
    UNPIVOT (
        SELECT report_id,
            COLUMNS('^(year|month|day|day_of_week|airline_code|origin_airport|destination_airport)$') IS NULL
        FROM reports
    )
    ON COLUMNS(* EXCLUDE (report_id)) INTO NAME column_name VALUE is_missing
)
WHERE is_missing
UNION ALL
SELECT report_id, column_name, 'max_length', length(content)::INT
FROM (
    UNPIVOT reports ON airline_code, origin_airport, destination_airport, tail_number, cancellation_reason
    INTO NAME column_name VALUE content
)
WHERE length(content) > CASE column_name WHEN 'tail_number' THEN 10 WHEN 'cancellation_reason' THEN 1 ELSE 5 END
