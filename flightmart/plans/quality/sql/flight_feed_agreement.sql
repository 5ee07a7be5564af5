WITH stamped AS (
    SELECT nullif(upper(regexp_replace(flight_id, ${padding}, '', 'g')), 'NAN') AS stamped_id,
           repair_status, round_even(duration_hours * 100, 0) / 100 AS stamped_hours
    FROM ${distinct_flights}
    QUALIFY row_id = min(row_id) OVER (PARTITION BY stamped_id)
)
SELECT CASE WHEN stamped_id IS NULL THEN 'only_in_clock_feed'
            WHEN flight_id IS NULL THEN 'only_in_timestamp_feed'
            WHEN calculated_duration_hours IS NULL THEN 'clock_unreadable'
            WHEN repair_status = 'unresolved' THEN 'timestamps_unresolved'
            WHEN calculated_duration_hours = stamped_hours THEN 'agrees'
            ELSE 'differs'
       END AS verdict,
       count(*) AS flight_count
FROM ${silver_flights}
FULL JOIN stamped ON stamped_id = flight_id
WHERE coalesce(flight_id, stamped_id) IS NOT NULL
GROUP BY verdict
