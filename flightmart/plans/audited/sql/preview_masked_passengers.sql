SELECT row_id, passenger_id, first_name, last_name, email_masked, phone_masked, aadhaar_id_hash
FROM ${audited_passengers}
ORDER BY row_id
LIMIT 5
