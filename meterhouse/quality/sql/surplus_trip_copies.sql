SELECT trip_id, first_trip_id, trip_date, company, trip_total
FROM (SELECT first_trip_id, unnest(trip_ids[2:]) AS trip_id FROM {{duplicate_trip_groups}})
JOIN {{rebuild_fact_trips}} USING (trip_id)
