SELECT row_id, flight_id, airline, route, departure_time, duration_hours,
       route_mean_hours, route_std_hours, duration_anomaly_flag
FROM ${audited_flights}
WHERE route IS NOT NULL AND duration_hours IS NOT NULL
