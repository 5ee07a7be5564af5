-- Every payment row, with its amount as a number or null.
SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount)
FROM (
    SELECT * REPLACE (
        try_cast(regexp_extract(amount, '^[\t-\r ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r ]*\z', 1) AS DOUBLE)
            AS amount)
    FROM payments
)
