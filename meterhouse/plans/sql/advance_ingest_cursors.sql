WITH newest AS (
    SELECT dataset, max(trip_start_timestamp) AS latest FROM {{typed_feed}} GROUP BY dataset
),
fetched AS (SELECT dataset, count(*) AS records FROM {{after_cursor}} GROUP BY dataset)
SELECT
    dataset,
    if(records > 0, latest, state.last_watermark_ts) AS last_watermark_ts,
    if(records > 0, TIMESTAMP '2024-05-10 06:00:00', last_run_at) AS last_run_at,
    if(records > 0, 'ok', status) AS status,
    notes,
    coalesce(state.last_watermark_ts, latest - INTERVAL 60 DAY) AS window_start,
    coalesce(records, 0) AS fetched_records
FROM ingestion_state AS state FULL JOIN newest USING (dataset) LEFT JOIN fetched USING (dataset)
