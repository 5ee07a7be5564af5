SELECT *, rows_in - rows_out AS duplicates_removed
FROM (VALUES
    ('flights', (SELECT count(*) FROM flights_clock), (SELECT count(*) FROM ${silver_flights})),
    ('bookings', (SELECT count(*) FROM bookings), (SELECT count(*) FROM ${silver_bookings})),
    ('payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM ${silver_payments})),
    ('passengers', (SELECT count(*) FROM passengers), (SELECT count(*) FROM ${silver_passengers}))
) AS counts (table_name, rows_in, rows_out)
