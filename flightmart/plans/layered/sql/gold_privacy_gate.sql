WITH delivered AS (
    SELECT unnest([passport_number, emergency_contact_name, emergency_contact_phone]) AS value FROM bookings
    UNION ALL SELECT unnest([email, phone, aadhaar_id]) FROM passengers
),
personal AS (
    SELECT DISTINCT lower(regexp_replace(value, ${padding}, '', 'g')) AS secret FROM delivered
),
stored_rows AS (
    SELECT 'dim_flight' AS table_name, to_json(t) AS cells FROM ${gold_dim_flight} t
    UNION ALL SELECT 'dim_passenger', to_json(t) FROM ${silver_passengers} t
    UNION ALL SELECT 'fact_bookings', to_json(t) FROM ${gold_fact_bookings} t
    UNION ALL SELECT 'fact_payments', to_json(t) FROM ${gold_fact_payments} t
),
text_columns AS (
    SELECT 'dim_flight' AS table_name, unnest(['flight_id', 'airline', 'source', 'destination']) AS column_name
    UNION ALL SELECT 'dim_passenger', unnest(['passenger_id', 'first_name', 'last_name', 'email', 'phone', 'aadhaar_id'])
    UNION ALL SELECT 'fact_bookings', unnest([
        'booking_id', 'flight_id', 'passenger_id', 'status', 'passport_number', 'emergency_contact_name',
        'emergency_contact_phone', 'airline', 'source', 'destination', 'is_long_haul_anomaly'])
    UNION ALL SELECT 'fact_payments', unnest(['payment_id', 'booking_id', 'payment_method'])
),
texts AS (
    SELECT table_name, column_name, lower(regexp_replace(cells ->> column_name, ${padding}, '', 'g')) AS text
    FROM text_columns LEFT JOIN stored_rows USING (table_name)
)
SELECT table_name, column_name, count(text) AS value_count, count(secret) AS leaked_count,
       CASE WHEN column_name LIKE 'emergency%' THEN 0 ELSE count(text) - count(secret) END AS stored_count
FROM texts LEFT JOIN (FROM personal WHERE length(secret) >= 8) ON text = secret
GROUP BY table_name, column_name
