WITH stored AS (
    SELECT 'fact_trips' AS table_name, trip_date AS dt, 1 AS trips, trip_total AS revenue_total
    FROM {{rebuild_fact_trips}}
    UNION ALL SELECT 'daily_kpis', dt, trips, revenue_total FROM {{rebuild_daily_kpis}}
    UNION ALL SELECT 'hourly_kpis', dt, trips, revenue_total FROM {{rebuild_hourly_kpis}}
    UNION ALL SELECT 'payment_kpis', dt, trips, revenue_total FROM {{rebuild_payment_kpis}}
    UNION ALL SELECT 'zone_kpis', dt, trips, revenue_total FROM {{rebuild_zone_kpis}}
)
SELECT
    table_name, dt,
    count(*) AS row_count,
    sum(trips)::BIGINT AS trips,
    sum(revenue_total)::DECIMAL(18,2) AS revenue_total
FROM stored
GROUP BY table_name, dt
