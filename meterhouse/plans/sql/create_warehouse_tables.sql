WITH layouts AS (
    SELECT 'ingestion_state' AS table_name, * FROM (DESCRIBE ingestion_state)
    UNION ALL SELECT 'stg_trips', * FROM (DESCRIBE stg_trips)
    UNION ALL SELECT 'fact_trips', * FROM (DESCRIBE FROM {{rebuild_fact_trips}})
    UNION ALL SELECT 'daily_kpis', * FROM (DESCRIBE FROM {{rebuild_daily_kpis}})
    UNION ALL SELECT 'hourly_kpis', * FROM (DESCRIBE FROM {{rebuild_hourly_kpis}})
    UNION ALL SELECT 'payment_kpis', * FROM (DESCRIBE FROM {{rebuild_payment_kpis}})
    UNION ALL SELECT 'zone_kpis', * FROM (DESCRIBE FROM {{rebuild_zone_kpis}})
)
SELECT
    table_name,
    column_name,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type)
    END AS data_type,
    column_name IN ('trip_id', 'dataset') OR table_name LIKE '%kpis'
        AND column_name IN ('dt', 'hour', 'payment_type', 'zone_type', 'community_area') AS is_key,
    CASE table_name
        WHEN 'ingestion_state' THEN (SELECT count(*) FROM ingestion_state)
        WHEN 'stg_trips' THEN (SELECT count(*) FROM stg_trips)
        ELSE 0
    END AS row_count
FROM layouts
