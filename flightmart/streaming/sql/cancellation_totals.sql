SELECT airline,
       count(*) AS total_bookings,
       count(*) FILTER (status = 'CANCELLED') AS cancelled_bookings,
       100 * cancelled_bookings / total_bookings AS cancellation_rate_pct
FROM ${gold_fact_bookings}
WHERE airline IS NOT NULL
GROUP BY airline
