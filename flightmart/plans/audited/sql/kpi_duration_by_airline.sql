SELECT airline, avg(duration_hours) AS avg_duration_hours, count(duration_hours) AS flight_count
FROM ${distinct_flights}
GROUP BY airline
ORDER BY flight_count DESC, airline
