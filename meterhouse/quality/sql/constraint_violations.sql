WITH raw AS (SELECT DISTINCT * EXCLUDE (received_at) FROM raw_trips),
typed AS {{type_raw_trips}},
given AS (UNPIVOT raw ON COLUMNS(* EXCLUDE (arrival_no)) INTO NAME column_name VALUE raw_value),
kept AS (UNPIVOT typed ON COLUMNS(* EXCLUDE (arrival_no))::VARCHAR INTO NAME column_name VALUE text)
SELECT arrival_no, column_name, 'bad_value' AS rule, raw_value
FROM given ANTI JOIN kept USING (arrival_no, column_name)
UNION ALL
SELECT arrival_no, column_name, 'too_long', raw_value FROM given
WHERE length(raw_value) > MAP {'trip_id': 64, 'payment_type': 32, 'company': 128}[column_name]
UNION ALL
SELECT arrival_no, 'trip_id', 'null_key', NULL FROM raw WHERE trip_id IS NULL
UNION ALL
SELECT arrival_no, 'trip_id', 'repeated_key', trip_id FROM raw WHERE trip_id IS NOT NULL
QUALIFY arrival_no < max(arrival_no) OVER (PARTITION BY trip_id)
UNION ALL
SELECT arrival_no, 'speed_mph', 'speed_overflow', NULL FROM typed
WHERE trip_seconds > 0
    AND abs(trip_miles) * 3600 >= 9999999.9995::DECIMAL(28,4) * trip_seconds
