SELECT 'dim_flight' AS table_name, count(*) AS row_count FROM ${gold_dim_flight}
UNION ALL SELECT 'dim_passenger', count(*) FROM ${silver_passengers}
UNION ALL SELECT 'fact_bookings', count(*) FROM ${gold_fact_bookings}
UNION ALL SELECT 'fact_payments', count(*) FROM ${gold_fact_payments}
UNION ALL SELECT 'kpi_avg_duration_by_airline', count(*) FROM ${kpi_avg_duration_by_airline}
UNION ALL SELECT 'kpi_route_traffic', count(*) FROM ${kpi_route_bookings}
UNION ALL SELECT 'kpi_airline_distribution', count(*) FROM ${kpi_airline_flights}
UNION ALL SELECT 'kpi_cancellation_rate', count(*) FROM ${kpi_cancellation_rate}
