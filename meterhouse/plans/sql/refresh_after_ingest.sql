WITH fetched AS {{after_cursor}},
winners AS {{latest_fetched}},
written AS (
    SELECT trip_start_timestamp::DATE FROM winners
    UNION
    SELECT trip_start_timestamp::DATE FROM stg_trips SEMI JOIN winners USING (trip_id)
)
SELECT * REPLACE (
    if(dt IN (FROM written), refreshed_at, TIMESTAMP '2024-04-01 07:00:00') AS refreshed_at)
FROM {{source_to_daily_kpis}}
