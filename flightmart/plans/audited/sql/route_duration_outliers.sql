SELECT row_id, original_flight_id AS flight_id, route, duration_hours, route_mean_hours, route_std_hours,
       (duration_hours - route_mean_hours) / route_std_hours AS z_score
FROM ${annotated_flights}
WHERE duration_anomaly_flag
