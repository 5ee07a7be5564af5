SELECT row_id, flight_id, departure_time, reported_arrival, arrival_time, days_added, duration_hours, repair_status
FROM ${distinct_flights}
WHERE days_added > 0
