-- Flights without their exact copies, with the airline filled in and the arrival repaired.
WITH firsts AS (
    SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM flights GROUP BY ALL
), measured AS (
    SELECT *, (epoch_us(arrival_time) - epoch_us(departure_time)) / 1e6 / 3600 AS reported_hours FROM firsts
), fitted AS (
    SELECT *, list_filter([0, 1, 2, 3], lambda k: reported_hours + 24 * k BETWEEN 0 AND 8)[1] AS fit FROM measured
), shifted AS (
    SELECT *, arrival_time + to_days(coalesce(fit, 3)) AS new_arrival FROM fitted
)
SELECT row_id, flight_id, coalesce(airline, 'UNKNOWN') AS airline, source, destination, departure_time,
       new_arrival AS arrival_time,
       coalesce(shifted.airline = 'UNKNOWN', true) AS airline_reported_missing,
       (epoch_us(new_arrival) - epoch_us(departure_time)) / 1e6 / 3600 AS duration_hours,
       coalesce(new_arrival::DATE > departure_time::DATE, false) AS is_overnight,
       source || '-' || destination AS route,
       duration,
       reported_hours,
       shifted.arrival_time AS reported_arrival,
       coalesce(fit, 3) AS days_added,
       CASE WHEN fit = 0 THEN 'ok' WHEN fit > 0 THEN 'repaired' ELSE 'unresolved' END AS repair_status
FROM shifted
