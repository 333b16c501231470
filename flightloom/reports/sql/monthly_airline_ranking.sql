WITH ranked AS (
    SELECT year, month, airline_code, avg(departure_delay) AS avg_departure_delay,
        CAST(rank() OVER (PARTITION BY year, month ORDER BY avg(departure_delay)) AS INT) AS delay_rank
    FROM loaded
    WHERE departure_delay IS NOT NULL
    GROUP BY year, month, airline_code
)
SELECT this.*, earlier.delay_rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS earlier ON earlier.airline_code = this.airline_code
    AND make_date(earlier.year, earlier.month, 1) + INTERVAL 1 MONTH = make_date(this.year, this.month, 1)
