WITH kept AS ${annotated_flights}, conflicts AS ${passenger_conflicts_export}
SELECT 'flights' AS table_name, row_id, flight_id AS record_key, 'exact_duplicate_row_dropped' AS issue, '' AS detail
FROM flights WHERE row_id NOT IN (SELECT row_id FROM kept)
UNION ALL
SELECT 'flights', row_id, original_flight_id, 'flight_id_collision_disambiguated', 'reassigned -> ' || flight_id
FROM kept WHERE flights_sharing_id > 1
UNION ALL
SELECT 'flights', row_id, flight_id, 'airline_missing_or_unknown', ''
FROM kept WHERE airline_reported_missing
UNION ALL
SELECT 'flights', row_id, flight_id, 'corrupted_arrival_date_corrected',
       'duration_hours=' || coalesce(printf('%.2f', round_even(duration_hours * 100, 0) / 100), 'nan')
FROM kept WHERE days_added > 0
UNION ALL
SELECT 'bookings', row_id, booking_id, 'status_missing_or_invalid', ''
FROM bookings WHERE status IS NULL OR status = 'INVALID'
UNION ALL
SELECT 'payments', row_id, payment_id, 'amount_missing_or_invalid',
       'raw_value=' || coalesce('''' || amount || '''', 'nan')
FROM payments WHERE row_id IN (SELECT row_id FROM ${parsed_payments} WHERE amount IS NULL)
UNION ALL
SELECT 'passengers', row_id, passenger_id, 'passenger_id_reused_conflicting_record',
       'name=' || coalesce(first_name, 'nan') || ' ' || coalesce(last_name, 'nan')
           || ', email=' || coalesce(email, 'nan')
FROM conflicts
UNION ALL
SELECT 'passengers', row_id, passenger_id, 'aadhaar_id_invalid_length', 'len=' || coalesce(length(aadhaar_id), 0)
FROM passengers WHERE length(aadhaar_id) IS DISTINCT FROM 12 AND row_id NOT IN (SELECT row_id FROM conflicts)
