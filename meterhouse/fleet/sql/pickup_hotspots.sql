WITH RECURSIVE dense AS (
    SELECT
        [floor(pickup_centroid_latitude * 200), floor(pickup_centroid_longitude * 200)]::INTEGER[]
            AS cell,
        count(*) AS trips
    FROM {{rebuild_fact_trips}}
    WHERE abs(pickup_centroid_latitude) + abs(pickup_centroid_longitude) > 0
    GROUP BY cell
    QUALIFY count(*) * count(*) OVER () >= sum(count(*)) OVER ()
),
reach (cell, other) AS (
    SELECT cell, cell FROM dense
    UNION
    SELECT reach.cell, dense.cell
    FROM reach
    JOIN dense ON abs(dense.cell[1] - other[1]) <= 1 AND abs(dense.cell[2] - other[2]) <= 1
)
SELECT
    own.cell[1] AS cell_y,
    own.cell[2] AS cell_x,
    own.trips,
    min(other)[1] AS hotspot_y,
    min(other)[2] AS hotspot_x,
    count(*) AS hotspot_cells,
    sum(member.trips)::BIGINT AS hotspot_trips
FROM dense AS own JOIN reach USING (cell) JOIN dense AS member ON member.cell = other
GROUP BY own.cell, own.trips
