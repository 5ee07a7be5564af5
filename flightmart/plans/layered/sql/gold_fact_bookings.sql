SELECT *, CASE WHEN calculated_duration_hours > 4 THEN 'Yes' ELSE 'No' END AS is_long_haul_anomaly
FROM ${silver_bookings}
LEFT JOIN ${gold_dim_flight} USING (flight_id)
