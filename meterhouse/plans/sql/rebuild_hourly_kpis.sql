-- Each mean is a pair of whole numbers, so that it rounds exactly.
WITH fractions AS (
    SELECT
        trip_date AS dt,
        trip_hour AS hour,
        count(*) AS trips,
        sum(trip_total)::DECIMAL(18,2) AS revenue_total,
        [sum(trip_seconds) * 10000, count(trip_seconds)]::HUGEINT[] AS avg_trip_seconds,
        [sum(speed_mph) * 10000, count(speed_mph)]::HUGEINT[] AS avg_speed_mph
    FROM {{rebuild_fact_trips}}
    GROUP BY dt, hour
)
SELECT
    dt, hour, trips, revenue_total,
    (0.0001 * list_transform(
        [COLUMNS('avg_')], lambda f: sign(f[1]) * ((2 * abs(f[1]) + f[2]) // (2 * f[2]))
    )[1])::DECIMAL(18,4)
FROM fractions
