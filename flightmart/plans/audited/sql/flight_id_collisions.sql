SELECT row_id, original_flight_id, flight_id, flights_sharing_id,
       (SELECT count(*) FROM bookings WHERE bookings.flight_id = original_flight_id) AS stranded_bookings
FROM ${annotated_flights}
WHERE flights_sharing_id > 1
