SELECT *
FROM ${masked_passengers}
WHERE row_id IN (SELECT min(row_id) FROM passengers GROUP BY passenger_id)
