SELECT status, column_name, total_rows, total_rows - present AS missing_count,
    (total_rows - present) / total_rows AS missing_share
FROM (
    UNPIVOT (
        SELECT CASE WHEN cancelled = 1 THEN 'cancelled' WHEN diverted = 1 THEN 'diverted' ELSE 'other' END
                AS status,
            count(*) AS total_rows, count(COLUMNS(* EXCLUDE (src_seq)))
        FROM flights
        GROUP BY status
    )
    ON COLUMNS(* EXCLUDE (status, total_rows)) INTO NAME column_name VALUE present
)
