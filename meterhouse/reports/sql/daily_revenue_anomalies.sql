WITH days AS (
    SELECT dt, trips, coalesce(revenue_total, 0) AS revenue FROM {{executive_daily_trend}}
),
calendar AS (
    SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM days
),
expected AS (
    SELECT calendar.dt, list(revenue ORDER BY revenue)[2] AS expected_revenue
    FROM calendar JOIN days ON calendar.dt - days.dt IN (7, 14, 21, 28)
    GROUP BY calendar.dt
    HAVING count(*) >= 3
)
SELECT
    dt,
    coalesce(days.trips, 0) AS trips,
    coalesce(revenue, 0) AS revenue_total,
    expected_revenue,
    CASE
        WHEN days.trips IS NULL THEN 'no_data'
        WHEN revenue > 1.4 * expected_revenue THEN 'high'
        WHEN revenue < 0.6 * expected_revenue THEN 'low'
        ELSE 'normal'
    END AS verdict
FROM expected LEFT JOIN days USING (dt)
