WITH bodies AS (SELECT DISTINCT record_no, body FROM trip_feed)
SELECT * FROM {{body_fields}}
