WITH trips AS {{rebuild_fact_trips}},
ends (zone_type, latitude, longitude, trip_total) AS (
    SELECT 'pickup', pickup_centroid_latitude, pickup_centroid_longitude, trip_total FROM trips
    UNION ALL
    SELECT 'dropoff', dropoff_centroid_latitude, dropoff_centroid_longitude, trip_total FROM trips
)
SELECT
    zone_type, latitude, longitude,
    count(*) AS trips,
    sum(trip_total)::DECIMAL(18,2) AS revenue_total
FROM ends
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
