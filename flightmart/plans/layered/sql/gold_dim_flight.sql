SELECT flight_id, airline, source, destination, calculated_duration_hours
FROM ${silver_flights}
