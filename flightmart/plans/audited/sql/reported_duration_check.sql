WITH compared AS (
    SELECT airline,
           (epoch_us(arrival_time) - epoch_us(departure_time)) / 1e6 AS recomputed,
           CASE WHEN regexp_full_match(duration, '\d\d:[0-5]\d:[0-5]\d')
                THEN try_cast(duration[1:2] AS INTEGER) * 3600 + try_cast(duration[4:5] AS INTEGER) * 60
                     + try_cast(duration[7:8] AS INTEGER)
           END AS reported
    FROM ${distinct_flights}
)
SELECT airline,
       CASE WHEN recomputed IS NULL THEN 'no_times'
            WHEN reported IS NULL THEN 'unreadable'
            WHEN abs(reported - recomputed) < 0.5 THEN 'agrees'
            ELSE 'differs'
       END AS verdict,
       count(*) AS flight_count
FROM compared
GROUP BY ALL
