WITH cells AS ${raw_values}, owners AS (
    SELECT 'bookings' AS table_name, row_id, min(row_id) OVER (PARTITION BY booking_id) AS kept_row FROM bookings
    UNION ALL SELECT 'payments', row_id, min(row_id) OVER (PARTITION BY payment_id) FROM payments
    UNION ALL SELECT 'passengers', row_id, min(row_id) OVER (PARTITION BY passenger_id) FROM passengers
), compared AS (
    SELECT own.table_name, own.column_name, kept_row, own.value, kept.value AS kept_value
    FROM owners
    JOIN cells own ON own.table_name = owners.table_name AND own.row_id = owners.row_id
    JOIN cells kept ON kept.table_name = own.table_name AND kept.column_name = own.column_name AND kept.row_id = kept_row
    WHERE own.row_id <> kept_row
), reported (table_name, column_name) AS (
    SELECT 'bookings', unnest(['flight_id', 'passenger_id', 'status', 'passport_number', 'emergency_contact_name',
                               'emergency_contact_phone'])
    UNION ALL SELECT 'payments', unnest(['booking_id', 'amount', 'payment_method'])
    UNION ALL SELECT 'passengers', unnest(['first_name', 'last_name', 'email', 'phone', 'aadhaar_id'])
)
SELECT table_name, column_name,
       count(kept_row) AS dropped_rows,
       count(*) FILTER (value IS DISTINCT FROM kept_value) AS differing_rows,
       count(DISTINCT kept_row) FILTER (value IS DISTINCT FROM kept_value) AS affected_ids,
       count(DISTINCT kept_row) FILTER (kept_value IS NULL AND value IS NOT NULL) AS fillable_ids
FROM reported
LEFT JOIN compared USING (table_name, column_name)
GROUP BY table_name, column_name
