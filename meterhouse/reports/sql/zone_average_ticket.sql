SELECT
    zone_type, community_area,
    count(*) AS trips,
    sum(trip_total)::DECIMAL(18,2) AS revenue_total,
    sum(trip_total) / count(*) AS avg_ticket
FROM {{zone_ends}}
GROUP BY zone_type, community_area
