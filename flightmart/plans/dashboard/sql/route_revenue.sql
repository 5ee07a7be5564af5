SELECT source, destination, count(*) AS total_bookings, sum(revenue) AS total_revenue,
       (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS traffic_rank,
       (rank() OVER (ORDER BY round(sum(revenue), 2) DESC))::INTEGER AS revenue_rank
FROM ${bookings_with_revenue}
WHERE source IS NOT NULL AND destination IS NOT NULL
GROUP BY source, destination
