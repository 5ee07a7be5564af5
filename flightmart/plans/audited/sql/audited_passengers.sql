SELECT row_id, passenger_id, first_name,
       coalesce(last_name, 'UNKNOWN') AS last_name,
       length(aadhaar_id) IS DISTINCT FROM 12 AS aadhaar_invalid_format,
       left(sha256(${salt} || aadhaar_id), 16) AS aadhaar_id_hash,
       CASE WHEN len(parts) <> 2 OR parts[1] = '' THEN '***'
            WHEN length(parts[1]) <= 2 THEN left(parts[1], 1) || '*@' || parts[2]
            ELSE rpad(left(parts[1], 1), length(parts[1])::INTEGER - 1, '*') || right(parts[1], 1) || '@' || parts[2]
       END AS email_masked,
       CASE WHEN length(phone) > 8 THEN rpad(left(phone, 6), length(phone)::INTEGER - 2, '*') || right(phone, 2)
            ELSE repeat('*', length(phone))
       END AS phone_masked
FROM (SELECT *, string_split(email, '@') AS parts FROM passengers)
WHERE row_id IN (SELECT min(row_id) FROM passengers GROUP BY passenger_id)
