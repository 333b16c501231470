SELECT count(*) AS pairs, nullif(corr(distance, arrival_delay), 'NaN') AS correlation
FROM loaded
WHERE distance IS NOT NULL AND arrival_delay IS NOT NULL
