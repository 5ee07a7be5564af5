SELECT table_name, column_name, count(*) AS null_count
FROM ${raw_values}
WHERE value IS NULL
GROUP BY table_name, column_name
