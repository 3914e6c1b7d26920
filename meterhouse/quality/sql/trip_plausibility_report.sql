WITH checked AS (
    SELECT
        company,
        trip_total <> fare + list_sum([0, tips, tolls, extras]) AS total_mismatch,
        list_min([fare, tips, tolls, extras, trip_total]) < 0 AS negative_amount,
        trip_end_timestamp < trip_start_timestamp AS ends_before_start,
        trip_seconds <= 0 AS no_duration,
        trip_seconds > 0 AND trip_miles * 36 > trip_seconds AS too_fast,
        total_mismatch OR negative_amount OR ends_before_start OR no_duration OR too_fast
            AS flagged_trips
    FROM {{rebuild_fact_trips}}
)
SELECT company, count(*) AS trips, count(nullif(COLUMNS(* EXCLUDE (company)), false))
FROM checked
GROUP BY company
