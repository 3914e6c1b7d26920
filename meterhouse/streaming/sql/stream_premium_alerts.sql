WITH areas AS (
    SELECT
        pickup_community_area,
        list(trip_total ORDER BY trip_total)[(99 * count(*) + 99) // 100] AS area_p99
    FROM {{rebuild_fact_trips}}
    WHERE trip_total IS NOT NULL
    GROUP BY pickup_community_area
    HAVING count(*) >= 100
),
judged AS (
    SELECT
        arrival_no, trip_id, pickup_community_area, trip_total,
        coalesce(area_p99, (SELECT p99_total FROM {{headline_metrics}} WHERE month_start IS NULL))
            AS threshold,
        if(area_p99 IS NULL, 'overall', 'area') AS basis
    FROM {{type_raw_trips}} LEFT JOIN areas USING (pickup_community_area)
)
SELECT * FROM judged WHERE trip_id IS NOT NULL AND trip_total > threshold
