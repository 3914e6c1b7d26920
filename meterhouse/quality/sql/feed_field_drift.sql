WITH valid AS MATERIALIZED (
    SELECT DISTINCT * FROM trip_feed WHERE json_valid(body) AND regexp_matches(body, '^\s*\{')
),
fields AS (
    SELECT dataset, published_at, member.key AS field_name, member.type AS kind
    FROM valid, json_each(body) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY record_no, member.key)
)
SELECT
    dataset,
    field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS records,
    count(*) / (SELECT count(*) FROM valid WHERE dataset = fields.dataset) AS record_share,
    min(published_at) AS first_seen,
    max(published_at) AS last_seen,
    field_name IN (
        SELECT column_name
        FROM (DESCRIBE SELECT * EXCLUDE (ingested_at, source_hash) FROM stg_trips)
    ) AS expected
FROM fields
GROUP BY 1, 2, 3
