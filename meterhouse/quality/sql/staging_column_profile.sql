WITH cells AS (
    FROM (
        SELECT
            date_trunc('month', trip_start_timestamp)::DATE AS month_start,
            COLUMNS(* EXCLUDE (ingested_at, source_hash))::VARCHAR
        FROM stg_trips
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (month_start))))
),
numbered AS (
    SELECT
        *,
        if(regexp_matches(column_name, '_id|_timestamp|_type|company'), NULL, text)::DECIMAL(18,7)
            AS number
    FROM cells
)
SELECT
    month_start, column_name,
    count(*) AS row_count,
    count(*) - count(text) AS null_count,
    count(DISTINCT text) AS distinct_count,
    min(number) AS min_value,
    max(number) AS max_value
FROM numbered
GROUP BY month_start, column_name
