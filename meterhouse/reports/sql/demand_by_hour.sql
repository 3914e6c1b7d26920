SELECT
    trip_hour AS hour,
    count(*) AS trips,
    sum(trip_total)::DECIMAL(18,2) AS revenue_total,
    count(*) / sum(count(*)) OVER () AS trip_share
FROM {{rebuild_fact_trips}}
GROUP BY hour
