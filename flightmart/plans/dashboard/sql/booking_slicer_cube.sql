SELECT grouping(airline, source, destination, status)::INTEGER AS rolled_up, airline, source, destination, status,
       count(*) AS total_bookings, count(DISTINCT passenger_id) AS passenger_count, sum(revenue) AS total_revenue
FROM ${bookings_with_revenue}
GROUP BY CUBE (airline, source, destination, status)
HAVING count(*) > 0
