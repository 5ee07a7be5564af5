WITH placed AS (
    SELECT paid.row_id, amount,
           CASE WHEN paid.row_id > min(paid.row_id) OVER (PARTITION BY payment_id) THEN 'duplicate'
                WHEN amount IS NULL THEN 'invalid_amount'
                WHEN facts.row_id IS NULL THEN 'no_booking'
                WHEN airline IS NULL THEN 'no_flight'
                WHEN source IS NULL OR destination IS NULL THEN 'no_route'
                ELSE 'routed'
           END AS bucket
    FROM ${parsed_payments} AS paid
    LEFT JOIN ${gold_fact_bookings} AS facts USING (booking_id)
)
SELECT bucket, count(row_id) AS payment_rows, coalesce(sum(amount), 0) AS total_amount
FROM (SELECT unnest(['duplicate', 'invalid_amount', 'no_booking', 'no_flight', 'no_route', 'routed']) AS bucket)
LEFT JOIN placed USING (bucket)
GROUP BY bucket
