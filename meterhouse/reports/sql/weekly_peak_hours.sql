WITH grid AS (
    SELECT dt, (isodow(dt) - 1)::INTEGER AS weekday, unnest(range(24))::TINYINT AS hour
    FROM {{executive_daily_trend}}
),
counts AS (
    SELECT weekday, hour, coalesce(trips, 0) AS started
    FROM grid LEFT JOIN {{rebuild_hourly_kpis}} USING (dt, hour)
)
SELECT
    weekday, hour,
    count(*)::INTEGER AS active_days,
    sum(started)::BIGINT AS trips,
    avg(started) AS avg_trips,
    list(started ORDER BY started)[(9 * count(*) + 9) // 10] AS busy_day_trips,
    row_number() OVER (PARTITION BY weekday ORDER BY sum(started) DESC, hour)::INTEGER AS peak_rank
FROM counts
GROUP BY weekday, hour
