WITH rides AS (
    SELECT
        * EXCLUDE (trip_id, ingested_at, source_hash),
        list(trip_id ORDER BY trip_id) AS trip_ids
    FROM {{rebuild_fact_trips}}
    GROUP BY ALL
)
SELECT
    trip_ids[1] AS first_trip_id,
    trip_ids,
    len(trip_ids) AS copies,
    trip_date,
    company,
    (trip_total * (copies - 1))::DECIMAL(18,2) AS excess_revenue
FROM rides
WHERE copies > 1
