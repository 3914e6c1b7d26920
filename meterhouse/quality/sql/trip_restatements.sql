WITH old AS (
    SELECT * EXCLUDE (ingested_at, source_hash) FROM legacy_fact_trips
    WHERE trip_start_timestamp IS NOT NULL
),
new AS (
    SELECT * EXCLUDE (ingested_at, source_hash) FROM stg_trips
    WHERE trip_start_timestamp IS NOT NULL
)
SELECT
    trip_id,
    CASE
        WHEN now.trip_id IS NULL THEN 'removed' WHEN was.trip_id IS NULL THEN 'added' ELSE 'changed'
    END AS change_type,
    was.trip_start_timestamp::DATE AS old_date,
    now.trip_start_timestamp::DATE AS new_date,
    was.trip_total AS old_total,
    now.trip_total AS new_total,
    (coalesce(new_total, 0) - coalesce(old_total, 0))::DECIMAL(18,2) AS revenue_delta
FROM (FROM old EXCEPT FROM new) AS was FULL JOIN (FROM new EXCEPT FROM old) AS now USING (trip_id)
WHERE change_type <> 'added' OR new_date <= (SELECT max(trip_start_timestamp)::DATE FROM old)
