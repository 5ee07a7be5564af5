SELECT airline, count(*) AS flight_count,
       round_even(count(*) / sum(count(*)) OVER () * 100 * 100, 0) / 100 AS pct_of_total
FROM ${distinct_flights}
GROUP BY airline
ORDER BY flight_count DESC, airline
