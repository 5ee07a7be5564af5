SELECT 'bookings_to_flights' AS relationship, count(*) AS orphan_count FROM bookings ANTI JOIN flights USING (flight_id)
UNION ALL SELECT 'bookings_to_passengers', count(*) FROM bookings ANTI JOIN passengers USING (passenger_id)
UNION ALL SELECT 'payments_to_bookings', count(*) FROM payments ANTI JOIN bookings USING (booking_id)
