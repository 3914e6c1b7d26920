-- Staging after the rows of `winners` have been inserted or have replaced their trips.
SELECT * FROM stg_trips ANTI JOIN winners USING (trip_id)
UNION ALL BY NAME
SELECT *, TIMESTAMP '2024-05-10 06:00:00' AS ingested_at FROM winners
