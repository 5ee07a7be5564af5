SELECT row_id, booking_id, flight_id, passenger_id,
       coalesce(nullif(status, 'INVALID'), 'UNKNOWN') AS status,
       nullif(bookings.status, 'INVALID') IS NULL AS status_reported_missing,
       left(sha256(${salt} || passport_number), 16) AS passport_number_hash
FROM bookings
