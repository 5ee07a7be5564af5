WITH clean_flights AS ${audited_flights}, entries AS ${anomaly_log}, sizes (scope, raw_rows, clean_rows) AS (
    SELECT 'flights', (SELECT count(*) FROM flights), count(*) FROM clean_flights
    UNION ALL SELECT 'bookings', count(*), count(*) FROM bookings
    UNION ALL SELECT 'payments', count(*), count(*) FROM payments
    UNION ALL SELECT 'passengers', count(*), count(DISTINCT [passenger_id]) FROM passengers
)
SELECT scope, 'raw_rows' AS metric, raw_rows::DOUBLE AS value FROM sizes
UNION ALL SELECT scope, 'clean_rows', clean_rows FROM sizes
UNION ALL SELECT scope, 'removed_rows', raw_rows - clean_rows FROM sizes
UNION ALL SELECT 'flights', 'avg_duration_hours', avg(duration_hours) FROM clean_flights
UNION ALL SELECT 'flights', 'duration_outliers', count(*) FILTER (duration_anomaly_flag) FROM clean_flights
UNION ALL SELECT 'anomalies', 'total', count(*) FROM entries
UNION ALL SELECT 'anomalies', issue, count(*) FROM entries GROUP BY issue
UNION ALL SELECT 'checks', 'repeated_flight_ids', count(*) - count(DISTINCT [flight_id]) FROM clean_flights
UNION ALL SELECT 'checks', 'negative_durations', count(*) FILTER (duration_hours < 0) FROM clean_flights
