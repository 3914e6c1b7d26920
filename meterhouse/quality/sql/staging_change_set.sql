WITH new AS {{latest_delivered}},
fields AS (SELECT row_number() OVER () AS place, column_name AS name FROM (DESCRIBE stg_trips)),
new_values AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM new)
    UNPIVOT INCLUDE NULLS (new_value FOR name IN (COLUMNS(* EXCLUDE (trip_id))))
),
old_values AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_trips)
    UNPIVOT INCLUDE NULLS (old_value FOR name IN (COLUMNS(* EXCLUDE (trip_id))))
),
changes AS (
    SELECT trip_id, string_agg(name, ',' ORDER BY place) AS changed_columns
    FROM new_values JOIN old_values USING (trip_id, name) JOIN fields USING (name)
    WHERE new_value IS DISTINCT FROM old_value
    GROUP BY trip_id
)
SELECT
    trip_id,
    arrival_no,
    (SELECT count(DISTINCT arrival_no) FROM raw_trips WHERE trip_id = new.trip_id) AS versions,
    CASE
        WHEN old.trip_id IS NULL THEN 'insert'
        WHEN changed_columns IS NULL THEN 'unchanged'
        ELSE 'update'
    END AS change_type,
    changed_columns,
    (coalesce(new.trip_total, 0) - coalesce(old.trip_total, 0))::DECIMAL(18,2) AS revenue_delta
FROM new LEFT JOIN stg_trips AS old USING (trip_id) LEFT JOIN changes USING (trip_id)
