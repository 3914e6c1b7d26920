SELECT
    dataset,
    published_at::DATE AS published_date,
    count(*) AS records,
    count(*) - count(lag) AS undated_records,
    count(*) FILTER (lag > 86400) AS late_1d,
    count(*) FILTER (lag > 259200) AS late_3d,
    max(lag) AS max_lag_seconds
FROM (SELECT *, date_diff('second', trip_start_timestamp, published_at) AS lag FROM {{typed_feed}})
GROUP BY dataset, published_date
