SELECT
    zone_type,
    row_number() OVER (PARTITION BY zone_type ORDER BY trips DESC, community_area)::INTEGER
        AS zone_rank,
    community_area, trips, revenue_total
FROM {{zone_average_ticket}}
QUALIFY zone_rank <= 10
