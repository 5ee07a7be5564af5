WITH tidy AS (
    SELECT * REPLACE (
        nullif(upper(regexp_replace(flight_id, ${padding}, '', 'g')), 'NAN') AS flight_id,
        array_to_string(list_transform(
            regexp_extract_all(regexp_replace(airline, ${padding}, '', 'g'), '\p{L}+|\P{L}+'),
            lambda run: upper(run[1]) || lower(run[2:])), '') AS airline)
    FROM flights_clock
), clock_fields AS (
    SELECT clock,
           try_cast(fields.h AS INTEGER) AS h,
           try_cast(fields.m AS INTEGER) AS m,
           try_cast(fields.s AS INTEGER) AS s,
           upper(fields.half) AS half
    FROM (
        SELECT clock,
               regexp_extract(clock, '^(\d\d?):(\d\d?):(\d\d?)( [AaPp][Mm])?\z', ['h', 'm', 's', 'half']) AS fields
        FROM (SELECT departure_time AS clock FROM flights_clock UNION SELECT arrival_time FROM flights_clock)
    )
), clocks AS (
    SELECT clock, 3600 * CASE half WHEN ' AM' THEN h % 12 WHEN ' PM' THEN h % 12 + 12 ELSE h END + 60 * m + s AS seconds
    FROM clock_fields
    WHERE m < 60 AND s < 60 AND CASE WHEN half IN (' AM', ' PM') THEN h BETWEEN 1 AND 12 ELSE h < 24 END
)
SELECT tidy.* REPLACE (CASE WHEN coalesce(airline, '') IN ('', 'Nan') THEN 'Unknown' ELSE airline END AS airline),
       round_even(((landing.seconds - takeoff.seconds + 86400) % 86400)::DOUBLE / 3600 * 100, 0) / 100
           AS calculated_duration_hours
FROM tidy
LEFT JOIN clocks takeoff ON takeoff.clock = departure_time
LEFT JOIN clocks landing ON landing.clock = arrival_time
WHERE row_id IN (SELECT min(row_id) FROM tidy GROUP BY flight_id)
