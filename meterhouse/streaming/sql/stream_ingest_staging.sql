WITH winners AS (
    SELECT * EXCLUDE (record_no, dataset, published_at) FROM {{typed_feed}}
    WHERE trip_id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY trip_id)
)
SELECT * EXCLUDE (ingested_at, source_hash) FROM {{upserted}}
