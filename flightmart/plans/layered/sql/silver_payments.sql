SELECT *
FROM ${parsed_payments}
WHERE row_id IN (SELECT min(row_id) FROM payments GROUP BY payment_id)
