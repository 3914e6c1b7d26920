-- The rows of `staged` that have a start, with their date, hour and speed.
SELECT
    * EXCLUDE (ingested_at, source_hash),
    trip_start_timestamp::DATE AS trip_date,
    hour(trip_start_timestamp)::TINYINT AS trip_hour,
    CASE WHEN trip_seconds > 0 THEN TRY_CAST(
        sign(trip_miles) * 0.001
        * (((abs(trip_miles) * 1000)::HUGEINT * 7200 + trip_seconds) // (2::HUGEINT * trip_seconds))
        AS DECIMAL(10,3)) END AS speed_mph,
    ingested_at,
    source_hash
FROM staged
WHERE trip_start_timestamp IS NOT NULL
