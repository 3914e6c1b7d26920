SELECT
    trip_date AS dt,
    coalesce(payment_type, 'Unknown') AS payment_type,
    count(*) AS trips,
    sum(trip_total)::DECIMAL(18,2) AS revenue_total
FROM {{rebuild_fact_trips}}
GROUP BY ALL
