SELECT coalesce(nullif(status, 'INVALID'), 'UNKNOWN') AS status, count(*) AS booking_count
FROM bookings
GROUP BY ALL
ORDER BY booking_count DESC, 1
