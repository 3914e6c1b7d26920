SELECT
    trip_start_timestamp::DATE AS dt,
    coalesce(payment_type, 'Unknown') AS payment_type,
    count(*) AS trips,
    sum(trip_total)::DECIMAL(18,2) AS revenue_total
FROM {{latest_delivered}}
WHERE trip_start_timestamp IS NOT NULL
GROUP BY ALL
