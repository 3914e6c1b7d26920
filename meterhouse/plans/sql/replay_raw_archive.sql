WITH bodies AS (
    SELECT
        [run_id, page_offset, page_id, generate_subscripts(records, 1)] AS origin,
        unnest(records)::VARCHAR AS body
    FROM {{good_pages}}
),
untyped AS {{body_fields}}
SELECT * EXCLUDE (origin)
FROM {{typed_fields}}
WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY origin DESC) = 1
