-- The feed's records after each dataset's cursor or, without one, in its last 60 days.
SELECT feed.*
FROM {{typed_feed}} AS feed LEFT JOIN ingestion_state USING (dataset)
QUALIFY trip_start_timestamp > coalesce(
    last_watermark_ts, max(trip_start_timestamp) OVER (PARTITION BY dataset) - INTERVAL 60 DAY)
