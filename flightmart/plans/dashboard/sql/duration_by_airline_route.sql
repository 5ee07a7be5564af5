SELECT airline, source, destination, avg(calculated_duration_hours) AS avg_duration_hours
FROM ${silver_flights}
WHERE source IS NOT NULL AND destination IS NOT NULL
GROUP BY airline, source, destination
