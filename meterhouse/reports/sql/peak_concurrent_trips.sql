WITH rides AS (
    SELECT
        company,
        trip_start_timestamp AS began,
        trip_start_timestamp + to_seconds(trip_seconds) AS ended
    FROM {{rebuild_fact_trips}}
    WHERE trip_seconds > 0
),
under_way AS (
    SELECT
        company, began,
        (
            SELECT count(*) FROM rides
            WHERE company IS NOT DISTINCT FROM own.company
                AND began <= own.began AND ended > own.began
        ) AS riding
    FROM rides AS own
)
SELECT
    company,
    began::DATE AS dt,
    count(*) AS trips,
    max(riding) AS peak_trips,
    first(began ORDER BY riding DESC, began) AS peak_at
FROM under_way
GROUP BY company, dt
