SELECT * FROM legacy_fact_trips
UNION ALL BY NAME
SELECT * FROM {{rebuild_fact_trips}} ANTI JOIN legacy_fact_trips USING (trip_id)
