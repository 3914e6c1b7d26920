SELECT
    trip_hour AS hour,
    count(*) AS trips,
    sum(trip_miles) * 3600 / nullif(sum(trip_seconds), 0) AS speed_mph,
    avg(trip_seconds) / 60 AS avg_minutes
FROM {{rebuild_fact_trips}}
GROUP BY hour
