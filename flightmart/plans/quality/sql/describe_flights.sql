WITH clean AS ${audited_flights}, label_columns (column_name) AS (
    SELECT unnest(['flight_id', 'airline', 'source', 'destination', 'route', 'airline_reported_missing',
                   'is_overnight', 'duration_anomaly_flag'])
), number_columns (column_name) AS (
    SELECT unnest(['departure_time', 'arrival_time', 'duration_hours', 'route_mean_hours', 'route_std_hours'])
), label_counts AS (
    SELECT column_name, value, count(*) AS frequency
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clean) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
), numbers AS (
    FROM (SELECT epoch(COLUMNS('_time')), COLUMNS('_hours') FROM clean) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, coalesce(sum(frequency), 0)::BIGINT AS value_count, count(value) AS unique_count,
       first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM label_columns LEFT JOIN label_counts USING (column_name)
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, count(value) AS value_count, avg(value) AS mean,
       CASE WHEN column_name LIKE '%hours' THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM number_columns LEFT JOIN numbers USING (column_name)
GROUP BY column_name
