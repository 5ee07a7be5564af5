SELECT DISTINCT manager, row_id, booking_id, flight_id, status, airline, source, destination
FROM (SELECT *, unnest([source, destination]) AS hub FROM ${gold_fact_bookings})
JOIN hub_managers USING (hub)
WHERE manager IS NOT NULL
