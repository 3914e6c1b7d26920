WITH winners AS (SELECT * EXCLUDE (arrival_no) FROM {{latest_delivered}})
SELECT * FROM {{upserted}}
