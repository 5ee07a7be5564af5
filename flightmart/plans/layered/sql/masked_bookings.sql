-- Every booking row as silver would show it.
SELECT * REPLACE (
    CASE coalesce(upper(regexp_replace(status, ${padding}, '', 'g')), '')
        WHEN '' THEN 'UNKNOWN'
        WHEN 'NAN' THEN 'UNKNOWN'
        WHEN 'INVALID' THEN 'CANCELLED'
        ELSE upper(regexp_replace(status, ${padding}, '', 'g'))
    END AS status,
    CASE WHEN coalesce(regexp_replace(passport_number, ${padding}, '', 'g'), '') = '' THEN passport_number
         WHEN length(passport_number) < 4 THEN 'XXXX'
         ELSE lpad(right(passport_number, 4), length(passport_number)::INTEGER, 'X')
    END AS passport_number,
    CASE WHEN coalesce(regexp_replace(emergency_contact_phone, ${padding}, '', 'g'), '') = ''
         THEN emergency_contact_phone
         WHEN length(emergency_contact_phone) < 4 THEN 'XXXXX'
         ELSE left(emergency_contact_phone, 4) || 'XXXXX' || right(emergency_contact_phone, 4)
    END AS emergency_contact_phone)
FROM bookings
