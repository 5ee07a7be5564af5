SELECT *, (SELECT count(*) FROM bookings WHERE bookings.flight_id = clean.flight_id) AS booking_count
FROM ${audited_flights} AS clean
