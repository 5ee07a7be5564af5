SELECT 'flights' AS table_name, count(*) AS row_count, 7 AS column_count,
       count(*) - count(DISTINCT [flight_id]) AS duplicate_count
FROM flights
UNION ALL SELECT 'bookings', count(*), 7, count(*) - count(DISTINCT [booking_id]) FROM bookings
UNION ALL SELECT 'payments', count(*), 4, count(*) - count(DISTINCT [payment_id]) FROM payments
UNION ALL SELECT 'passengers', count(*), 6, count(*) - count(DISTINCT [passenger_id]) FROM passengers
