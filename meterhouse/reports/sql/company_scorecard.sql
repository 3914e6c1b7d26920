SELECT
    company,
    count(*) AS trips,
    sum(trip_total)::DECIMAL(18,2) AS revenue_total,
    sum(trip_total) / count(*) AS avg_ticket,
    if(sum(trip_total) > 0, sum(tips) / sum(trip_total), NULL) AS tip_rate,
    sum(trip_miles) * 3600 / nullif(sum(trip_seconds), 0) AS speed_mph,
    sum(trip_total) / nullif(sum(trip_miles), 0) AS revenue_per_mile
FROM {{rebuild_fact_trips}}
GROUP BY company
