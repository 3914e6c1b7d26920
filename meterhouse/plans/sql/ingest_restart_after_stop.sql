WITH fetched AS {{after_cursor}},
winners AS {{latest_fetched}}
SELECT
    dt, trips, trips AS distinct_trips, inserted_trips + replaced_trips AS loaded_trips,
    revenue_total
FROM {{upserted_by_date}}
