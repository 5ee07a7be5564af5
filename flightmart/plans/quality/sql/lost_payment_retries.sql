SELECT kept.row_id, kept.payment_id, kept.booking_id,
       retry.row_id AS retry_row_id, retry.amount, retry.payment_method
FROM ${silver_payments} AS kept
JOIN ${parsed_payments} AS retry
  ON retry.payment_id = kept.payment_id AND retry.booking_id IS NOT DISTINCT FROM kept.booking_id
WHERE kept.amount IS NULL AND retry.amount IS NOT NULL
QUALIFY retry.row_id = min(retry.row_id) OVER (PARTITION BY kept.row_id)
