WITH forms AS (
    SELECT flight_id,
           nullif(nullif(upper(regexp_replace(flight_id, '[^A-Za-z0-9]', '', 'g')), ''), 'NAN') AS canonical_flight_id
    FROM (SELECT flight_id FROM bookings UNION SELECT flight_id FROM flights_clock)
), firsts AS (
    SELECT canonical_flight_id, min(row_id) AS flight_row_id
    FROM flights_clock JOIN forms USING (flight_id)
    GROUP BY canonical_flight_id
)
SELECT row_id, booking_id, canonical_flight_id, flight_row_id,
       CASE WHEN flight_row_id IS NULL THEN 'unmatched'
            WHEN flight_id IN (SELECT flight_id FROM flights_clock) THEN 'exact'
            ELSE 'recovered'
       END AS match_kind
FROM bookings
LEFT JOIN forms USING (flight_id)
LEFT JOIN firsts USING (canonical_flight_id)
