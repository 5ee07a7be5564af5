SELECT payment_method, coalesce(sum(amount), 0) AS total_revenue, avg(amount) AS avg_amount, count(amount) AS tx_count
FROM ${parsed_payments}
WHERE payment_method IS NOT NULL
GROUP BY payment_method
