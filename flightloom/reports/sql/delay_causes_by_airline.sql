SELECT airline_code, cause, count(*) FILTER (delay > 0) AS flights_affected, coalesce(sum(delay), 0) AS minutes,
    coalesce(sum(delay), 0) / nullif(sum(sum(delay)) OVER (PARTITION BY airline_code), 0) AS share
FROM accepted
UNPIVOT INCLUDE NULLS (
    delay FOR cause IN (air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay)
)
GROUP BY airline_code, cause
