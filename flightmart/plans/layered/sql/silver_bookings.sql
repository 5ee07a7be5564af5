SELECT *
FROM ${masked_bookings}
WHERE row_id IN (SELECT min(row_id) FROM bookings GROUP BY booking_id)
