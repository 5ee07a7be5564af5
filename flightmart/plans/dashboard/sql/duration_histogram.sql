SELECT floor(calculated_duration_hours * 2) / 2 AS bin_start,
       count(*) AS flight_count,
       count(*) FILTER (calculated_duration_hours > 4) AS long_haul_count
FROM ${silver_flights}
WHERE calculated_duration_hours IS NOT NULL
GROUP BY bin_start
