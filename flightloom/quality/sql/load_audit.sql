SELECT
    count(*) AS rows_read,
    count(*) FILTER (outcome = 'duplicate') AS duplicates_removed,
    count(*) FILTER (outcome = 'invalid') AS invalid_removed,
    count(*) FILTER (outcome = 'broken') AS broken_removed,
    count(*) FILTER (outcome = 'loaded') AS rows_loaded,
    avg((outcome = 'loaded')::INT) AS loaded_share
FROM outcomes
