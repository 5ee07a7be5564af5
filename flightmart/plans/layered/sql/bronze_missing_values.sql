SELECT *
FROM (
    SELECT row_id,
           CASE WHEN NOT list_contains(${missing_words}, COLUMNS(* EXCLUDE (row_id)))
                THEN COLUMNS(* EXCLUDE (row_id)) END
    FROM bookings
)
WHERE coalesce(booking_id, flight_id, passenger_id, status, passport_number,
               emergency_contact_name, emergency_contact_phone) IS NOT NULL
