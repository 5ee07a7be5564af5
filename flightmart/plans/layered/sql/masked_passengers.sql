-- Every passenger row as silver would show it.
SELECT row_id,
       passenger_id,
       names[1] AS first_name,
       names[2] AS last_name,
       CASE WHEN coalesce(regexp_replace(email, ${padding}, '', 'g'), '') = '' THEN email
            WHEN len(string_split(email, '@')) <> 2 THEN '***'
            ELSE left(split_part(email, '@', 1), 1) || '***@' || split_part(email, '@', 2)
       END AS email,
       CASE WHEN coalesce(regexp_replace(phone, ${padding}, '', 'g'), '') = '' THEN phone
            WHEN length(phone) < 4 THEN 'XXXXX'
            ELSE left(phone, 4) || 'XXXXX' || right(phone, 4)
       END AS phone,
       CASE WHEN regexp_replace(aadhaar_id, ${padding}, '', 'g') = '' THEN aadhaar_id
            ELSE sha256(aadhaar_id)
       END AS aadhaar_id
FROM (
    SELECT *,
           list_transform([first_name, last_name], lambda name: array_to_string(list_transform(
               regexp_extract_all(regexp_replace(name, ${padding}, '', 'g'), '\p{L}+|\P{L}*'),
               lambda run: upper(run[1]) || lower(run[2:])), '')) AS names
    FROM passengers
)
