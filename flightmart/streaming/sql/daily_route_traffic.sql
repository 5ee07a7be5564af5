SELECT departure_time::DATE AS departure_date, source, destination,
       count(*) AS flight_count,
       count(*) FILTER (is_overnight) AS overnight_count,
       avg(duration_hours) AS avg_duration_hours
FROM ${distinct_flights}
WHERE departure_time IS NOT NULL AND route IS NOT NULL
GROUP BY ALL
