SELECT *, amount IS NULL AS amount_reported_invalid
FROM ${parsed_payments}
