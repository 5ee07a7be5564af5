SELECT *, amount IS NOT NULL AS is_valid_payment
FROM ${silver_payments}
