SELECT
    'monthly_comparison' AS dataset_name, month_start::VARCHAR AS item, trips, revenue_total,
    revenue_growth AS figure
FROM {{monthly_comparison}}
UNION ALL
SELECT 'payment_mix', payment_type, trips, revenue_total, revenue_share FROM {{payment_mix}}
UNION ALL
SELECT 'demand_by_hour', hour::VARCHAR, trips, revenue_total, trip_share FROM {{demand_by_hour}}
UNION ALL
SELECT 'revenue_by_weekday', weekday::VARCHAR, trips, revenue_total, revenue_per_day
FROM {{revenue_by_weekday}}
UNION ALL
SELECT 'top_zones', zone_type || ':' || community_area, trips, revenue_total, zone_rank
FROM {{top_zones}}
UNION ALL
SELECT 'zone_average_ticket', zone_type || ':' || community_area, trips, revenue_total, avg_ticket
FROM {{zone_average_ticket}}
