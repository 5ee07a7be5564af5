SELECT (row_number() OVER (ORDER BY flight_count DESC, source, destination))::INTEGER AS position, *
FROM ${kpi_route_traffic}
ORDER BY position
LIMIT 10
