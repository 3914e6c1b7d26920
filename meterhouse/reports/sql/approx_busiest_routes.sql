SELECT COLUMNS('centroid'), count(*) AS trips
FROM {{rebuild_fact_trips}}
WHERE COLUMNS('centroid') IS NOT NULL
GROUP BY 1, 2, 3, 4
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
