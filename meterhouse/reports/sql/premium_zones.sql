WITH judged AS (
    SELECT
        *,
        trip_total > (SELECT p99_total FROM {{headline_metrics}} WHERE month_start IS NULL)
            AS premium
    FROM {{zone_ends}}
    WHERE trip_total IS NOT NULL
),
sides AS (SELECT zone_type, avg(premium::INTEGER) AS usual FROM judged GROUP BY zone_type)
SELECT
    zone_type, community_area,
    count(*) AS trips,
    count(*) FILTER (premium) AS premium_trips,
    sum(if(premium, trip_total, 0))::DECIMAL(18,2) AS premium_revenue,
    avg(premium::INTEGER) AS premium_share,
    premium_share / nullif(usual, 0) AS lift
FROM judged JOIN sides USING (zone_type)
GROUP BY zone_type, community_area, usual
