WITH trips AS (
    SELECT
        * REPLACE (coalesce(payment_type, 'Unknown') AS payment_type),
        date_trunc('month', trip_date)::DATE AS month_start
    FROM {{rebuild_fact_trips}}
)
SELECT
    grouping(month_start, company, payment_type)::INTEGER AS rollup_level,
    month_start, company, payment_type,
    count(*) AS trips,
    sum(trip_total)::DECIMAL(18,2) AS revenue_total,
    sum(tips)::DECIMAL(18,2) AS tips_total,
    sum(trip_total) / count(*) AS avg_ticket,
    if(sum(trip_total) > 0, sum(tips) / sum(trip_total), NULL) AS tip_rate,
    sum(trip_miles) * 3600 / nullif(sum(trip_seconds), 0) AS speed_mph,
    sum(trip_total) / nullif(sum(trip_miles), 0) AS revenue_per_mile
FROM trips
GROUP BY CUBE (month_start, company, payment_type)
HAVING count(*) > 0
