WITH untyped AS (SELECT DISTINCT arrival_no AS origin, * FROM raw_trips)
SELECT origin AS arrival_no, * EXCLUDE (origin) FROM {{typed_fields}}
