WITH latest AS (
    SELECT * FROM {{typed_feed}}
    WHERE trip_id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY trip_id)
),
differing AS (
    SELECT * EXCLUDE (record_no, dataset, published_at) FROM latest
    EXCEPT
    SELECT * EXCLUDE (ingested_at, source_hash) FROM stg_trips
)
SELECT
    trip_id, dataset, record_no, new.trip_start_timestamp,
    CASE
        WHEN new.trip_start_timestamp < last_watermark_ts THEN 'before_cursor'
        WHEN new.trip_start_timestamp = last_watermark_ts THEN 'at_cursor'
        WHEN new.trip_start_timestamp IS NULL THEN 'no_start'
    END AS reason,
    if(old.trip_id IS NULL, 'missing', 'stale') AS problem,
    (coalesce(new.trip_total, 0) - coalesce(old.trip_total, 0))::DECIMAL(18,2) AS revenue_delta
FROM latest AS new
SEMI JOIN differing USING (trip_id)
JOIN ingestion_state USING (dataset)
LEFT JOIN stg_trips AS old USING (trip_id)
WHERE last_watermark_ts IS NOT NULL AND reason IS NOT NULL
