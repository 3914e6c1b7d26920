-- The daily KPIs of `staged`. Each ratio is a pair of whole numbers, so that it rounds exactly.
WITH trips AS {{fact_rows}},
top_buckets AS (
    SELECT trip_date AS dt, max(trip_total) AS p99_trip_total
    FROM (
        SELECT * FROM trips WHERE trip_total IS NOT NULL
        QUALIFY ntile(100) OVER (PARTITION BY trip_date ORDER BY trip_total) = 100
    )
    GROUP BY dt
),
fractions AS (
    SELECT
        trip_date AS dt,
        count(*) AS trips,
        sum(trip_total)::DECIMAL(18,2) AS revenue_total,
        sum(tips)::DECIMAL(18,2) AS tips_total,
        [sum(trip_total) * 10000, count(*)]::HUGEINT[] AS revenue_per_trip,
        [sum(tips) * 100000000, sum(trip_total) * 100]::HUGEINT[] AS tip_rate,
        [sum(trip_miles) * 10000, count(trip_miles)]::HUGEINT[] AS avg_trip_miles,
        [sum(trip_seconds) * 10000, count(trip_seconds)]::HUGEINT[] AS avg_trip_seconds,
        [sum(speed_mph) * 10000, count(speed_mph)]::HUGEINT[] AS avg_speed_mph
    FROM trips
    GROUP BY dt
),
rounded AS (
    SELECT
        dt, trips, revenue_total, tips_total,
        list_transform(
            [COLUMNS('_per_|_rate|avg_')],
            lambda f: if(f[2] > 0, sign(f[1]) * ((2 * abs(f[1]) + f[2]) // (2 * f[2])), NULL))[1]
    FROM fractions
)
SELECT
    dt, trips, revenue_total,
    (revenue_per_trip * 0.0001)::DECIMAL(18,4) AS revenue_per_trip,
    tips_total,
    (tip_rate * 0.000001)::DECIMAL(18,6) AS tip_rate,
    (COLUMNS('avg_') * 0.0001)::DECIMAL(18,4),
    p99_trip_total::DECIMAL(18,2) AS p99_trip_total,
    TIMESTAMP '2024-05-10 06:00:00' AS refreshed_at
FROM rounded LEFT JOIN top_buckets USING (dt)
