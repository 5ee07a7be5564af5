WITH monthly AS (
    SELECT airline, date_trunc('month', departure_time)::DATE AS month_start, count(*) AS flight_count
    FROM ${distinct_flights}
    WHERE departure_time IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
       100 * this.flight_count / sum(this.flight_count) OVER (PARTITION BY this.month_start) AS market_share_pct,
       CASE WHEN this.month_start > min(this.month_start) OVER ()
            THEN this.flight_count - coalesce(earlier.flight_count, 0) END AS flight_change
FROM monthly this
LEFT JOIN monthly earlier
       ON earlier.airline = this.airline AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
