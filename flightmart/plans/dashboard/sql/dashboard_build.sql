WITH routes AS ${route_revenue}
SELECT 'executive_summary' AS table_name, count(*) AS row_count FROM ${executive_summary}
UNION ALL SELECT 'duration_histogram', count(*) FROM ${duration_histogram}
UNION ALL SELECT 'duration_by_airline_route', count(*) FROM ${duration_by_airline_route}
UNION ALL SELECT 'airline_scorecard', count(*) FROM ${airline_scorecard}
UNION ALL SELECT 'route_revenue', count(*) FROM routes
UNION ALL SELECT 'route_matrix_total_bookings', count(DISTINCT source) FROM routes
UNION ALL SELECT 'route_matrix_total_revenue', count(DISTINCT source) FROM routes
UNION ALL SELECT 'route_passengers', count(*) + count(DISTINCT source) + 1 FROM routes
UNION ALL SELECT 'booking_slicer_cube', count(*) FROM ${booking_slicer_cube}
UNION ALL SELECT 'passenger_activity', count(*) FROM ${passenger_activity}
UNION ALL SELECT 'airline_trends', count(*) FROM ${airline_monthly_trends}
UNION ALL SELECT 'duration_scatter', count(*) FROM ${duration_scatter}
UNION ALL SELECT 'hub_bookings', count(*) FROM ${hub_scoped_bookings}
