SELECT source, destination, count(*) AS total_bookings
FROM ${gold_fact_bookings}
WHERE source IS NOT NULL AND destination IS NOT NULL
GROUP BY source, destination
