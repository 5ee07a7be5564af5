-- Distinct flights with their new ids and their route's statistics.
WITH windowed AS (
    SELECT *,
           flight_id AS original_flight_id,
           count(flight_id) OVER (PARTITION BY flight_id) AS flights_sharing_id,
           row_number() OVER (PARTITION BY flight_id ORDER BY row_id) AS turn,
           CASE WHEN route IS NOT NULL THEN avg(duration_hours) OVER routes END AS route_mean_hours,
           CASE WHEN route IS NOT NULL AND min(duration_hours) OVER routes < max(duration_hours) OVER routes
                THEN stddev_samp(duration_hours) OVER routes ELSE 0 END AS route_std_hours
    FROM ${distinct_flights}
    WINDOW routes AS (PARTITION BY route)
)
SELECT * REPLACE (CASE WHEN flights_sharing_id > 1 THEN flight_id || '-DUP' || turn ELSE flight_id END AS flight_id),
       coalesce(round(abs(duration_hours - route_mean_hours) / nullif(route_std_hours, 0), 11) > 2, false)
           AS duration_anomaly_flag
FROM windowed
