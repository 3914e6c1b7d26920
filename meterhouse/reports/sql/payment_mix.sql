SELECT
    coalesce(payment_type, 'Unknown') AS payment_type,
    count(*) AS trips,
    sum(trip_total)::DECIMAL(18,2) AS revenue_total,
    count(*) / sum(count(*)) OVER () AS trip_share,
    sum(trip_total) / nullif(sum(sum(trip_total)) OVER (), 0) AS revenue_share
FROM {{rebuild_fact_trips}}
GROUP BY 1
