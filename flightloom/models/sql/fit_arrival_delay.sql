-- The distance slope comes from regressing out departure delay first (Frisch-Waugh-Lovell).
WITH measured AS (
    SELECT airline_code, arrival_delay AS y, departure_delay AS a, distance AS b,
        distance - regr_slope(distance, departure_delay) OVER (PARTITION BY airline_code) * departure_delay
            AS own_b
    FROM accepted
    WHERE cancelled = 0 AND arrival_delay + departure_delay + distance IS NOT NULL
),
sloped AS (
    SELECT *,
        CASE WHEN min(a) OVER airline < max(a) OVER airline AND min(b) OVER airline < max(b) OVER airline
            AND max(own_b) OVER airline - min(own_b) OVER airline > 1e-6
        THEN regr_slope(y, if(isnan(own_b), NULL, own_b)) OVER airline END AS per_mile
    FROM measured
    WINDOW airline AS (PARTITION BY airline_code)
),
fitted AS (
    SELECT *, regr_slope(y - per_mile * b, a) OVER (PARTITION BY airline_code) AS per_minute FROM sloped
)
SELECT airline_code, count(*) AS flights, avg(y - per_minute * a - per_mile * b) AS intercept,
    any_value(per_minute) AS per_departure_minute, any_value(per_mile) AS per_mile,
    1 - var_pop(y - per_minute * a - fitted.per_mile * b) / nullif(var_pop(y), 0) AS r_squared
FROM fitted
GROUP BY airline_code
