SELECT left(sha256(${salt} || passport_number), 16) AS passport_number_hash,
       count(DISTINCT passenger_id) AS passenger_count,
       count(DISTINCT booking_id) AS booking_count,
       min(row_id) AS first_row_id
FROM bookings
WHERE passenger_id IS NOT NULL AND regexp_replace(passport_number, ${padding}, '', 'g') <> ''
GROUP BY passport_number_hash
HAVING passenger_count >= 2
