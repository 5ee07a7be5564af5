SELECT row_id, flight_id, airline, source, destination, departure_time, arrival_time, airline_reported_missing,
       duration_hours, is_overnight, route, route_mean_hours, route_std_hours, duration_anomaly_flag
FROM ${annotated_flights}
