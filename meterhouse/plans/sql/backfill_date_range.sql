WITH fetched AS (
    SELECT * FROM {{typed_feed}}
    WHERE trip_start_timestamp::DATE BETWEEN DATE '2024-02-01' AND DATE '2024-03-31'
),
winners AS {{latest_fetched}}
SELECT * FROM {{upserted_by_date}}
