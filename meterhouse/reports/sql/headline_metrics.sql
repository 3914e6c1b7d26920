SELECT
    date_trunc('month', trip_date)::DATE AS month_start,
    count(*) AS trips,
    sum(trip_total)::DECIMAL(18,2) AS revenue_total,
    sum(tips)::DECIMAL(18,2) AS tips_total,
    sum(trip_total) / count(*) AS avg_ticket,
    if(sum(trip_total) > 0, sum(tips) / sum(trip_total), NULL) AS tip_rate,
    list(trip_total ORDER BY trip_total)[(99 * count(trip_total) + 99) // 100] AS p99_total,
    avg(trip_seconds) / 60 AS avg_minutes,
    sum(trip_miles) * 3600 / nullif(sum(trip_seconds), 0) AS speed_mph,
    sum(trip_total) / nullif(sum(trip_miles), 0) AS revenue_per_mile
FROM {{rebuild_fact_trips}}
GROUP BY ROLLUP (month_start)
