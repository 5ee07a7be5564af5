WITH facts AS (
    SELECT *, count(airline) OVER (PARTITION BY passenger_id, airline) AS bookings_with_airline
    FROM ${bookings_with_revenue}
)
SELECT passenger_id,
       count(row_id) AS total_bookings,
       count(*) FILTER (status = 'CANCELLED') AS cancelled_bookings,
       count(*) FILTER (calculated_duration_hours > 4) AS long_haul_bookings,
       coalesce(sum(revenue), 0) AS total_spend,
       first(airline ORDER BY bookings_with_airline DESC, airline) AS top_airline
FROM (SELECT DISTINCT passenger_id FROM passengers WHERE passenger_id IS NOT NULL)
LEFT JOIN facts USING (passenger_id)
GROUP BY passenger_id
