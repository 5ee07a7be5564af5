WITH dim_flight AS ${gold_dim_flight},
figures AS (
    SELECT 'flights_by_airline' AS measure, airline AS label, flight_count::DOUBLE AS audited, NULL::DOUBLE AS gold
    FROM ${kpi_airline_share}
    UNION ALL SELECT 'flights_by_airline', airline, NULL, 1 FROM dim_flight
    UNION ALL SELECT 'flights_by_route', route, flight_count, NULL FROM ${kpi_route_traffic}
    UNION ALL SELECT 'flights_by_route', source || '-' || destination, NULL, 1 FROM dim_flight
    UNION ALL SELECT 'bookings_by_status', status, booking_count, NULL FROM ${kpi_booking_status}
    UNION ALL SELECT 'bookings_by_status', status, NULL, 1 FROM ${gold_fact_bookings}
    UNION ALL SELECT 'revenue_by_method', payment_method, total_revenue, NULL FROM ${kpi_revenue_by_method}
    UNION ALL SELECT 'revenue_by_method', payment_method, NULL, coalesce(amount, 0) FROM ${gold_fact_payments}
    UNION ALL SELECT 'avg_duration_hours', '', value, NULL FROM ${kpi_overall_duration} WHERE metric LIKE 'Average%'
    UNION ALL SELECT 'avg_duration_hours', '', NULL, avg(calculated_duration_hours) FROM dim_flight
)
SELECT measure, upper(regexp_replace(label, ${padding}, '', 'g')) AS group_key,
       sum(audited) AS audited_value, sum(gold) AS gold_value,
       CASE WHEN abs(sum(audited) - sum(gold)) < 0.005 THEN 'agrees'
            WHEN sum(audited) - sum(gold) IS NULL THEN 'missing' ELSE 'differs' END AS verdict
FROM figures
WHERE label IS NOT NULL
GROUP BY 1, 2
