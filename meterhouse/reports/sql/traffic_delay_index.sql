WITH paced AS (
    SELECT *, trip_miles * (sum(trip_seconds) OVER route / sum(trip_miles) OVER route) AS expected
    FROM {{rebuild_fact_trips}}
    WHERE pickup_community_area IS NOT NULL AND dropoff_community_area IS NOT NULL
        AND trip_miles > 0 AND trip_miles <= 200 AND trip_seconds BETWEEN 1 AND 10800
    WINDOW route AS (PARTITION BY pickup_community_area, dropoff_community_area)
)
SELECT
    pickup_community_area,
    trip_hour AS hour,
    count(*) AS trips,
    sum(trip_seconds)::BIGINT AS actual_seconds,
    sum(expected) AS expected_seconds,
    actual_seconds / expected_seconds AS delay_index
FROM paced
GROUP BY pickup_community_area, hour
