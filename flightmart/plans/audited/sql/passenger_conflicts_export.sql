SELECT *
FROM passengers
WHERE row_id NOT IN (SELECT min(row_id) FROM passengers GROUP BY passenger_id)
