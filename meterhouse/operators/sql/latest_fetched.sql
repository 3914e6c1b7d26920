-- Of each trip in `fetched`, the record with the latest start, then the one published last.
SELECT * EXCLUDE (record_no, dataset, published_at)
FROM fetched
WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trip_id ORDER BY trip_start_timestamp DESC, record_no DESC) = 1
