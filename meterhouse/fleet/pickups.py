"""Spatial clustering of pickups, independent of area boundaries."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from meterhouse.operators.clustering import k_means
from meterhouse.operators.graphs import connected_components
from meterhouse.scratch import materialize

CELLS_PER_DEGREE = 200

# A stand has converged once it is within this many degrees (about 90 m) of its pickups' centroid.
STAND_TOLERANCE = 0.0008

# Cell ids are row-major, with a row width that exceeds the range of longitude indices.
_ROW_WIDTH = 2**32
_FORWARD_NEIGHBOUR_OFFSETS = (1, _ROW_WIDTH - 1, _ROW_WIDTH, _ROW_WIDTH + 1)


def count_pickups_by_position(trips: DataFrame) -> DataFrame:
    """Count trips (``weight``) per pickup position, excluding nulls and (0, 0) (no GPS fix)."""
    lat_col = "pickup_centroid_latitude"
    lon_col = "pickup_centroid_longitude"
    geolocated = trips.filter(f"{lat_col} IS NOT NULL AND {lon_col} IS NOT NULL")
    grouped = geolocated.filter(f"{lat_col} <> 0 OR {lon_col} <> 0").groupBy(
        lat_col, lon_col
    )
    return grouped.count().toDF("latitude", "longitude", "weight")


def find_hotspots(
    trips: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Assign each grid cell with at least the mean pickup count to a hotspot.

    A hotspot is a connected component of dense cells that share a side or corner. It is labelled
    with the coordinates of its lowest-numbered cell.
    """
    grid = count_pickups_by_position(trips).groupBy(
        expr(f"CAST(floor(latitude * {cells_per_degree}) AS INT) AS cell_y"),
        expr(f"CAST(floor(longitude * {cells_per_degree}) AS INT) AS cell_x"),
    )
    cells = materialize(grid.agg(expr("sum(weight) AS trips")))
    mean_trips = cells.selectExpr(
        "(sum(trips) + count(*) - 1) DIV nullif(count(*), 0)"
    ).scalar()
    dense_cells = cells.filter(col("trips") >= mean_trips)
    dense_cells = materialize(
        dense_cells.selectExpr("*", f"cell_y * {_ROW_WIDTH} + cell_x AS node")
    )
    neighbours = ", ".join(f"node + {offset}" for offset in _FORWARD_NEIGHBOUR_OFFSETS)
    edges = dense_cells.selectExpr(
        "node AS src", f"explode(array({neighbours})) AS dst"
    ).join(dense_cells.selectExpr("node AS dst"), "dst")
    labelled = dense_cells.join(connected_components(edges), "node", "left")
    labelled = labelled.withColumn("root", coalesce("root", "node"))
    hotspots = labelled.groupBy("root").agg(
        expr("min_by(cell_y, node) AS hotspot_y"),
        expr("min_by(cell_x, node) AS hotspot_x"),
        expr("count(*) AS hotspot_cells"),
        expr("sum(trips) AS hotspot_trips"),
    )
    return labelled.join(hotspots, "root").drop("root", "node")


def stands(trips: DataFrame, count: int = 12) -> DataFrame:
    """Choose taxi stand locations by k-means on pickups and count the trips nearest to each."""
    clusters = k_means(count_pickups_by_position(trips), count, STAND_TOLERANCE)
    columns = {
        "stand_no": pa.array(range(1, len(clusters) + 1), pa.int32()),
        "latitude": pa.array([cluster.latitude for cluster in clusters], pa.float64()),
        "longitude": pa.array(
            [cluster.longitude for cluster in clusters], pa.float64()
        ),
        "trips": pa.array([cluster.weight for cluster in clusters], pa.int64()),
    }
    return trips.sparkSession.createDataFrame(pa.table(columns))
