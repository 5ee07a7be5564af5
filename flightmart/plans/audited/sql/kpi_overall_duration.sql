WITH timed AS ${distinct_flights}
SELECT 'Average Flight Duration (hrs)' AS metric, avg(duration_hours) AS value FROM timed
UNION ALL SELECT 'Median Flight Duration (hrs)', median(duration_hours) FROM timed
UNION ALL SELECT 'Min Duration (hrs)', min(duration_hours) FROM timed
UNION ALL SELECT 'Max Duration (hrs)', max(duration_hours) FROM timed
UNION ALL SELECT 'Overnight Flights', count(*) FILTER (is_overnight) FROM timed
UNION ALL SELECT 'Total Flights', count(*) FROM timed
