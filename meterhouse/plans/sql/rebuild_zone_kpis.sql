SELECT
    trip_date AS dt, zone_type, community_area,
    count(*) AS trips,
    sum(trip_total)::DECIMAL(18,2) AS revenue_total
FROM {{zone_ends}}
GROUP BY ALL
