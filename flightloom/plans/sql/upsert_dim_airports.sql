WITH after AS (
    SELECT * FROM current_airport_updates
    UNION ALL
    SELECT * FROM airports ANTI JOIN current_airport_updates USING (iata_code)
)
SELECT CAST(row_number() OVER (ORDER BY airports.iata_code IS NULL, after.iata_code) AS INT) AS airport_id,
    after.*,
    CASE
        WHEN airports.iata_code IS NULL THEN 'inserted'
        WHEN after IS DISTINCT FROM airports THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM after
LEFT JOIN airports ON airports.iata_code = after.iata_code
