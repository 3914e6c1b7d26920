-- Each row of `bodies` with the trip fields of its JSON `body`, as text.
SELECT
    * EXCLUDE (body, document),
    document IS NOT NULL AS readable,
    document ->> 'trip_id' AS trip_id,
    document ->> 'trip_start_timestamp' AS trip_start_timestamp,
    document ->> 'trip_end_timestamp' AS trip_end_timestamp,
    document ->> 'trip_seconds' AS trip_seconds,
    document ->> 'trip_miles' AS trip_miles,
    document ->> 'pickup_community_area' AS pickup_community_area,
    document ->> 'dropoff_community_area' AS dropoff_community_area,
    document ->> 'payment_type' AS payment_type,
    document ->> 'company' AS company,
    document ->> 'fare' AS fare,
    document ->> 'tips' AS tips,
    document ->> 'tolls' AS tolls,
    document ->> 'extras' AS extras,
    document ->> 'trip_total' AS trip_total,
    document ->> 'pickup_centroid_latitude' AS pickup_centroid_latitude,
    document ->> 'pickup_centroid_longitude' AS pickup_centroid_longitude,
    document ->> 'dropoff_centroid_latitude' AS dropoff_centroid_latitude,
    document ->> 'dropoff_centroid_longitude' AS dropoff_centroid_longitude
FROM (
    -- Bare numbers are quoted, so that they keep their spelling.
    SELECT
        *,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
            THEN regexp_replace(body, '(\w"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g')
        END AS document
    FROM bodies
)
