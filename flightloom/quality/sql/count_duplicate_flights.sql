SELECT count(*) FILTER (copy_no = 2) AS repeated_keys, count(*) FILTER (copy_no > 1) AS surplus_rows
FROM checked
