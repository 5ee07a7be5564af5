WITH masks AS (
    SELECT row_id, column_name, masked
    FROM ${masked_bookings} UNPIVOT (masked FOR column_name IN (passport_number, emergency_contact_phone))
    UNION ALL
    SELECT row_id, column_name, masked FROM ${masked_passengers} UNPIVOT (masked FOR column_name IN (email, phone))
), pairs AS (
    SELECT column_name, value, masked, count(DISTINCT value) OVER (PARTITION BY column_name, masked) AS origins
    FROM ${raw_values} JOIN masks USING (row_id, column_name)
    WHERE regexp_replace(value, ${padding}, '', 'g') <> ''
)
SELECT column_name,
       count(value) AS value_count,
       count(DISTINCT value) AS distinct_raw,
       count(DISTINCT masked) AS distinct_masked,
       count(DISTINCT masked) FILTER (origins = 1) AS singled_out,
       count(*) FILTER (CASE column_name
           WHEN 'passport_number' THEN length(value) = 4
           WHEN 'email' THEN len(string_split(value, '@')) = 2 AND length(split_part(value, '@', 1)) <= 1
           ELSE length(value) BETWEEN 4 AND 8
       END) AS fully_shown
FROM (SELECT unnest(['passport_number', 'emergency_contact_phone', 'email', 'phone']) AS column_name)
LEFT JOIN pairs USING (column_name)
GROUP BY column_name
