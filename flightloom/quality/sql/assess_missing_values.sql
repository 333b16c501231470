SELECT column_name, total_rows - present AS missing_count,
    round_even((total_rows - present) * 10000 / total_rows, 0) / 100 AS missing_percent, total_rows
FROM (
    UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(* EXCLUDE (src_seq))) FROM flights)
    ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE present
)
WHERE present < total_rows
