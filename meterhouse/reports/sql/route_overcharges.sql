WITH charged AS (SELECT * FROM {{rebuild_fact_trips}} WHERE trip_total > 0),
routes AS (
    SELECT
        pickup_community_area, dropoff_community_area,
        list(trip_total ORDER BY trip_total)[(count(*) + 1) // 2] AS route_median,
        count(*) AS route_trips
    FROM charged
    GROUP BY pickup_community_area, dropoff_community_area
)
SELECT
    trip_id, company, pickup_community_area, dropoff_community_area, trip_total,
    route_median, route_trips,
    (trip_total - route_median)::DECIMAL(10,2) AS excess
FROM charged JOIN routes USING (pickup_community_area, dropoff_community_area)
WHERE route_trips >= 5 AND trip_total > 3 * route_median
