SELECT 'fact_trips' AS table_name, count(trip_start_timestamp) AS row_count FROM stg_trips
UNION ALL
SELECT 'daily_kpis', count(DISTINCT trip_start_timestamp::DATE) FROM stg_trips
