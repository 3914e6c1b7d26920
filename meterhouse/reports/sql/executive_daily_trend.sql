SELECT
    trip_date AS dt,
    count(*) AS trips,
    sum(trip_total)::DECIMAL(18,2) AS revenue_total,
    sum(trip_total) / count(*) AS avg_ticket,
    list(trip_total ORDER BY trip_total)[(99 * count(trip_total) + 99) // 100] AS p99_total
FROM {{rebuild_fact_trips}}
GROUP BY dt
