WITH operated AS (
    SELECT airline, count(*) AS flight_count, 100 * count(*) / sum(count(*)) OVER () AS market_share_pct,
           avg(calculated_duration_hours) AS avg_duration_hours
    FROM ${silver_flights}
    GROUP BY airline
)
SELECT operated.*,
       count(row_id) AS total_bookings,
       100 * count(*) FILTER (status = 'CANCELLED') / nullif(count(row_id), 0) AS cancellation_rate_pct,
       coalesce(sum(revenue), 0) AS total_revenue
FROM operated
LEFT JOIN ${bookings_with_revenue} USING (airline)
GROUP BY ALL
