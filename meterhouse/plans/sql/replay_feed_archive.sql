WITH loads (load_no, seen_before) AS (
    VALUES (1, TIMESTAMP '2024-04-11'), (2, TIMESTAMP '2024-04-21'), (3, TIMESTAMP 'infinity')
),
seen AS (
    SELECT load_no, feed.* FROM {{typed_feed}} AS feed JOIN loads ON published_at < seen_before
),
newest AS (SELECT load_no, dataset, max(trip_start_timestamp) AS latest FROM seen GROUP BY ALL),
windows AS (
    SELECT load_no, dataset, coalesce(
        greatest(last_watermark_ts, lag(latest) OVER (PARTITION BY dataset ORDER BY load_no)),
        latest - INTERVAL 60 DAY) AS window_start
    FROM newest LEFT JOIN ingestion_state USING (dataset)
)
SELECT seen.* EXCLUDE (load_no, record_no, dataset, published_at)
FROM seen JOIN windows USING (load_no, dataset)
WHERE trip_start_timestamp > window_start AND trip_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trip_id ORDER BY load_no DESC, trip_start_timestamp DESC, record_no DESC) = 1
