WITH booked AS ${route_revenue}, cells AS (
    SELECT source, unnest((SELECT list(DISTINCT destination) FROM booked)) AS destination
    FROM (SELECT DISTINCT source FROM booked)
)
SELECT source, destination, coalesce(total_bookings, 0) AS total_bookings, coalesce(total_revenue, 0) AS total_revenue
FROM cells
LEFT JOIN booked USING (source, destination)
