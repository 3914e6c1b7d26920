WITH staged AS {{upsert_staging}},
old AS (SELECT * EXCLUDE (ingested_at, source_hash) FROM stg_trips),
new AS (SELECT * EXCLUDE (ingested_at, source_hash) FROM staged),
touched AS (
    SELECT trip_start_timestamp::DATE
    FROM ((FROM old EXCEPT FROM new) UNION ALL (FROM new EXCEPT FROM old))
)
SELECT * REPLACE (
    if(dt IN (FROM touched), refreshed_at, TIMESTAMP '2024-04-01 07:00:00') AS refreshed_at)
FROM {{daily_kpi_rows}}
