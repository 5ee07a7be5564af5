SELECT *
FROM ${parsed_payments}
ANTI JOIN bookings USING (booking_id)
