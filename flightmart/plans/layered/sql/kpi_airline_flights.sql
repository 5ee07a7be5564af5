SELECT airline, count(*) AS total_flights_operated
FROM ${silver_flights}
GROUP BY airline
ORDER BY total_flights_operated DESC, airline
