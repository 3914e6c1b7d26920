-- Each trip under its pickup area and under its dropoff area.
UNPIVOT (
    SELECT trip_date, trip_total, pickup_community_area AS pickup, dropoff_community_area AS dropoff
    FROM {{rebuild_fact_trips}}
) ON pickup, dropoff INTO NAME zone_type VALUE community_area
