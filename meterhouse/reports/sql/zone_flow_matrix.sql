WITH routes AS (
    SELECT
        pickup_community_area AS pickup,
        dropoff_community_area AS dropoff,
        count(*) AS trips,
        sum(trip_total)::DECIMAL(18,2) AS revenue_total,
        list_sort(list(trip_seconds) FILTER (trip_seconds > 0)) AS seconds
    FROM {{rebuild_fact_trips}}
    WHERE pickup IS NOT NULL AND dropoff IS NOT NULL
    GROUP BY pickup, dropoff
)
SELECT
    there.pickup AS pickup_community_area,
    there.dropoff AS dropoff_community_area,
    there.trips,
    there.revenue_total,
    there.trips / sum(there.trips) OVER (PARTITION BY there.pickup) AS origin_share,
    coalesce(back.trips, 0) AS return_trips,
    there.trips - return_trips AS net_trips,
    there.seconds[(len(there.seconds) + 1) // 2] AS median_seconds
FROM routes AS there
LEFT JOIN routes AS back ON back.pickup = there.dropoff AND back.dropoff = there.pickup
