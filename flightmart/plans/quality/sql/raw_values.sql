-- Every value of the four raw tables as text, nulls included.
SELECT 'flights' AS table_name, *
FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM flights)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'bookings', * FROM bookings UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'payments', * FROM payments UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'passengers', * FROM passengers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
