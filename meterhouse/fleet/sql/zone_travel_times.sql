-- Relaxes every pair by one more leg until no pair improves.
WITH RECURSIVE direct AS (
    SELECT
        pickup_community_area AS from_area,
        dropoff_community_area AS to_area,
        list(trip_seconds ORDER BY trip_seconds)[(count(*) + 1) // 2] AS direct_seconds
    FROM {{rebuild_fact_trips}}
    WHERE trip_seconds > 0 AND from_area <> to_area
    GROUP BY from_area, to_area
    HAVING count(*) >= 3
),
best (from_area, to_area, way) USING KEY (from_area, to_area) AS (
    SELECT from_area, to_area, [direct_seconds, 1]::BIGINT[] FROM direct
    UNION ALL
    SELECT longer.*
    FROM (
        SELECT best.from_area, direct.to_area, min([way[1] + direct_seconds, way[2] + 1]) AS way
        FROM best JOIN direct ON direct.from_area = best.to_area
        WHERE direct.to_area <> best.from_area
        GROUP BY ALL
    ) AS longer
    LEFT JOIN recurring.best AS known USING (from_area, to_area)
    WHERE known.way IS NULL OR longer.way < known.way
)
SELECT from_area, to_area, way[1] AS best_seconds, way[2]::INTEGER AS legs, direct_seconds
FROM best LEFT JOIN direct USING (from_area, to_area)
