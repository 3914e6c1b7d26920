-- The typed last delivery of each trip in the batch.
SELECT * FROM {{type_raw_trips}}
WHERE trip_id IS NOT NULL
QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY trip_id)
