SELECT
    (isodow(trip_date) - 1)::INTEGER AS weekday,
    count(*) AS trips,
    sum(trip_total)::DECIMAL(18,2) AS revenue_total,
    count(DISTINCT trip_date)::INTEGER AS active_days,
    revenue_total / active_days AS revenue_per_day
FROM {{rebuild_fact_trips}}
GROUP BY weekday
