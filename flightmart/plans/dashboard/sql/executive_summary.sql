SELECT count(*) AS total_bookings,
       (SELECT coalesce(sum(amount), 0) FROM ${silver_payments}) AS total_revenue,
       (SELECT avg(calculated_duration_hours) FROM ${silver_flights}) AS avg_duration_hours,
       100 * count(*) FILTER (status = 'CANCELLED') / nullif(count(*), 0) AS cancellation_rate_pct
FROM ${silver_bookings}
