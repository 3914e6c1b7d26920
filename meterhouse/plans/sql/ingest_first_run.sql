WITH fetched AS (
    SELECT * FROM {{typed_feed}}
    QUALIFY trip_start_timestamp
        > max(trip_start_timestamp) OVER (PARTITION BY dataset) - INTERVAL 60 DAY
)
SELECT *, TIMESTAMP '2024-05-10 06:00:00' AS ingested_at, NULL::VARCHAR AS source_hash
FROM {{latest_fetched}}
