WITH spelled AS (
    SELECT
        trip_id AS id,
        to_json(COLUMNS('trip_id|payment_type|company'))::VARCHAR,
        strftime(COLUMNS('_timestamp$'), '"%Y-%m-%d %H:%M:%S"'),
        COLUMNS('seconds|area')::VARCHAR,
        regexp_replace(
            COLUMNS('miles|fare|tips|tolls|extras|total|centroid')::VARCHAR, '(\.\d+?)0*$', '\1')
    FROM stg_trips
),
members AS (
    SELECT id, name, format('"{}":{}', name, coalesce(text, 'null')) AS member
    FROM spelled UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT id AS trip_id, md5('{' || string_agg(member, ',' ORDER BY name) || '}') AS source_hash
FROM members
GROUP BY id
