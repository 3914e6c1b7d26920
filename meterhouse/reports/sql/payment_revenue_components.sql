SELECT
    date_trunc('month', trip_date)::DATE AS month_start,
    coalesce(payment_type, 'Unknown') AS payment_type,
    count(*) AS trips,
    sum(fare)::DECIMAL(18,2) AS fare_total,
    sum(tips)::DECIMAL(18,2) AS tips_total,
    sum(tolls)::DECIMAL(18,2) AS tolls_total,
    sum(extras)::DECIMAL(18,2) AS extras_total,
    sum(trip_total)::DECIMAL(18,2) AS revenue_total,
    sum(list_sum([0, trip_total, -fare, -tips, -tolls, -extras]))::DECIMAL(18,2)
        AS unexplained_total,
    avg((tips > 0)::INTEGER) AS tipped_share
FROM {{rebuild_fact_trips}}
GROUP BY 1, 2
