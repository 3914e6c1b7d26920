WITH fetched AS (
    SELECT feed.*
    FROM {{typed_feed}} AS feed LEFT JOIN ingestion_state USING (dataset)
    QUALIFY trip_start_timestamp > coalesce(
        last_watermark_ts - INTERVAL 3 DAY,
        max(trip_start_timestamp) OVER (PARTITION BY dataset) - INTERVAL 60 DAY)
),
winners AS {{latest_fetched}}
SELECT * FROM {{upserted_by_date}}
