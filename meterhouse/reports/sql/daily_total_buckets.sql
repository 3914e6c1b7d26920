WITH bucketed AS (
    SELECT
        trip_date AS dt, trip_total,
        ntile(100) OVER (PARTITION BY trip_date ORDER BY trip_total)::INTEGER AS bucket
    FROM {{rebuild_fact_trips}}
    WHERE trip_total IS NOT NULL
)
SELECT
    dt, bucket,
    count(*) AS trips,
    min(trip_total) AS min_total,
    max(trip_total) AS max_total,
    sum(trip_total)::DECIMAL(18,2) AS revenue_total,
    (SELECT max(trip_total) FROM bucketed WHERE dt = own.dt AND bucket = 100) AS top_bucket_max
FROM bucketed AS own
GROUP BY dt, bucket
