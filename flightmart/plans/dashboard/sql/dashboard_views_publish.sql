SELECT 'hub_bookings' AS table_name, manager AS slice, count(row_id) AS row_count
FROM (SELECT DISTINCT manager FROM hub_managers WHERE manager IS NOT NULL)
LEFT JOIN ${hub_scoped_bookings} USING (manager)
GROUP BY manager
UNION ALL
SELECT 'duration_scatter', kind, count(row_id)
FROM (VALUES ('outlier', true), ('normal', false)) kinds (kind, duration_anomaly_flag)
LEFT JOIN ${duration_scatter} USING (duration_anomaly_flag)
GROUP BY kind
UNION ALL
SELECT 'airline_trends', airline, count(*) FROM ${airline_monthly_trends} GROUP BY airline
