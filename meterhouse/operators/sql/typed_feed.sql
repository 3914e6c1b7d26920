-- Each different record of the feed with its typed trip fields.
WITH bodies AS (
    SELECT DISTINCT struct_pack(record_no, dataset, published_at) AS origin, body FROM trip_feed
),
untyped AS {{body_fields}}
SELECT origin.*, * EXCLUDE (origin) FROM {{typed_fields}}
