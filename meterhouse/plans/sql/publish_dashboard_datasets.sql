WITH datasets (dataset_name, dashboard, counts) AS (
    SELECT 'executive_daily_trend', 'executive', list(trips) FROM {{executive_daily_trend}}
    UNION ALL SELECT 'monthly_comparison', 'executive', list(trips) FROM {{monthly_comparison}}
    UNION ALL SELECT 'payment_mix', 'executive', list(trips) FROM {{payment_mix}}
    UNION ALL SELECT 'premium_trips', 'executive', list(1) FROM {{premium_trips}}
    UNION ALL SELECT 'top_companies', 'companies', list(trips) FROM {{top_companies}}
    UNION ALL SELECT 'company_scorecard', 'companies', list(trips) FROM {{company_scorecard}}
    UNION ALL SELECT 'demand_by_hour', 'time', list(trips) FROM {{demand_by_hour}}
    UNION ALL SELECT 'speed_and_duration_by_hour', 'time', list(trips)
        FROM {{speed_and_duration_by_hour}}
    UNION ALL SELECT 'revenue_by_weekday', 'time', list(trips) FROM {{revenue_by_weekday}}
    UNION ALL SELECT 'top_zones', 'geography', list(trips) FROM {{top_zones}}
    UNION ALL SELECT 'zone_average_ticket', 'geography', list(trips) FROM {{zone_average_ticket}}
    UNION ALL SELECT 'centroid_demand', 'geography', list(trips) FROM {{centroid_demand}}
)
SELECT
    dataset_name, dashboard,
    coalesce(len(counts), 0) AS row_count,
    coalesce(list_sum(counts), 0)::BIGINT AS trips
FROM datasets
