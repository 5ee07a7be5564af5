SELECT row_id, flight_id, airline, source, destination, departure_time, arrival_time, duration_hours, is_overnight
FROM ${audited_flights}
ORDER BY row_id
LIMIT 5
