SELECT origin_airport, destination_airport, great_circle_miles, count(*) AS flights,
    min(distance) AS min_distance, max(distance) AS max_distance,
    count(*) FILTER (abs(distance - great_circle_miles) > 10) AS suspect_flights
FROM (
    SELECT origin_airport, destination_airport, distance,
        2 * 3958.8 * asin(sqrt(least(1,
            sin(radians(d.latitude - o.latitude) / 2) ** 2
            + cos(radians(o.latitude)) * cos(radians(d.latitude)) * sin(radians(d.longitude - o.longitude) / 2) ** 2
        ))) AS great_circle_miles
    FROM loaded
    JOIN airports AS o ON o.iata_code = origin_airport
    JOIN airports AS d ON d.iata_code = destination_airport
    WHERE distance + o.latitude + o.longitude + d.latitude + d.longitude IS NOT NULL
)
GROUP BY ALL
