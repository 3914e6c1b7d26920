WITH windowed AS (
    SELECT
        *,
        time_bucket(INTERVAL 15 MINUTE, trip_start_timestamp) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM {{rebuild_fact_trips}}
    WHERE pickup_community_area IS NOT NULL
)
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    pickup_community_area,
    count(*) AS trips,
    sum(trip_total)::DECIMAL(18,2) AS revenue_total
FROM windowed
GROUP BY ALL
