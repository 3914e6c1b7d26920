SELECT
    trip_id, trip_date, company, trip_total,
    p99_total AS day_p99,
    (SELECT p99_total FROM {{headline_metrics}} WHERE month_start IS NULL) AS overall_p99,
    trip_total > day_p99 AS above_day,
    trip_total > (SELECT p99_total FROM {{headline_metrics}} WHERE month_start IS NULL)
        AS above_overall
FROM {{rebuild_fact_trips}} JOIN {{executive_daily_trend}} ON dt = trip_date
WHERE above_day OR above_overall
