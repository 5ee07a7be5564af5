-- The booking facts, each with the sum of its valid payments.
SELECT facts.*, coalesce(revenue, 0) AS revenue
FROM ${gold_fact_bookings} AS facts
LEFT JOIN (SELECT booking_id, sum(amount) AS revenue FROM ${silver_payments} GROUP BY booking_id) USING (booking_id)
