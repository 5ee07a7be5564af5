SELECT kept_status, latest_status, count(*) AS booking_count
FROM (
    SELECT kept.status AS kept_status, arg_max(delivered.status, delivered.row_id) AS latest_status
    FROM ${silver_bookings} AS kept
    JOIN ${masked_bookings} AS delivered
      ON delivered.booking_id = kept.booking_id
     AND delivered.flight_id IS NOT DISTINCT FROM kept.flight_id
     AND delivered.passenger_id IS NOT DISTINCT FROM kept.passenger_id
    GROUP BY kept.row_id, kept.status
)
GROUP BY kept_status, latest_status
