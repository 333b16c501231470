SELECT src_seq, 'month_range' AS rule, month AS bad_value FROM flights WHERE month NOT BETWEEN 1 AND 12
UNION ALL SELECT src_seq, 'day_range', day FROM flights WHERE day NOT BETWEEN 1 AND 31
UNION ALL SELECT src_seq, 'weekday_range', day_of_week FROM flights WHERE day_of_week NOT BETWEEN 1 AND 7
UNION ALL SELECT src_seq, 'cancelled_domain', cancelled FROM flights WHERE cancelled NOT IN (0, 1)
UNION ALL
SELECT src_seq, 'impossible_date', day
FROM checked
WHERE flight_date IS NULL AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
