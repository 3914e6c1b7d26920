-- That staging table per start date, with the rows that `winners` inserted and replaced.
SELECT
    trip_start_timestamp::DATE AS dt,
    count(*) AS trips,
    count(*) FILTER (loaded AND NOT known) AS inserted_trips,
    count(*) FILTER (loaded AND known) AS replaced_trips,
    sum(trip_total)::DECIMAL(18,2) AS revenue_total
FROM (
    SELECT
        *,
        trip_id IN (SELECT trip_id FROM winners) AS loaded,
        trip_id IN (SELECT trip_id FROM stg_trips) AS known
    FROM {{upserted}}
)
GROUP BY dt
