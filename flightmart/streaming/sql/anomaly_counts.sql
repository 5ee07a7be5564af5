WITH monitored (issue, table_name, rows_seen) AS (
    SELECT 'status_missing_or_invalid', 'bookings', count(*) FROM bookings
    UNION ALL SELECT 'amount_missing_or_invalid', 'payments', count(*) FROM payments
    UNION ALL SELECT 'passenger_id_reused_conflicting_record', 'passengers', count(*) FROM passengers
    UNION ALL SELECT 'aadhaar_id_invalid_length', 'passengers', count(*) FROM passengers
)
SELECT monitored.*, coalesce(count, 0) AS finding_count
FROM monitored
LEFT JOIN ${kpi_anomalies_summary} USING (issue)
