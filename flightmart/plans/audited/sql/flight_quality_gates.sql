WITH counts AS (
    SELECT 'raw' AS stage, count(*) AS rows_checked, count(*) - count(DISTINCT [flight_id]) AS repeats,
           count(*) FILTER (arrival_time < departure_time) AS negatives
    FROM flights
    UNION ALL
    SELECT 'clean', count(*), count(*) - count(DISTINCT [flight_id]), count(*) FILTER (duration_hours < 0)
    FROM ${audited_flights}
)
SELECT stage, 'unique_flight_id' AS check_name, rows_checked, repeats AS violations, repeats = 0 AS passed FROM counts
UNION ALL
SELECT stage, 'non_negative_duration', rows_checked, negatives, negatives = 0 FROM counts
