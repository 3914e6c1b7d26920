WITH fetched AS {{after_cursor}},
winners AS {{latest_fetched}}
SELECT * FROM {{upserted}}
