"""Map-ready tables: state metrics attached to polygon vertices, with a 0..1 fill scale.

The map outline is a table of vertices (``region, group_id, vertex_order,
long, lat``) keyed by lower-cased state name. A metric table holds at most
one row per state, so it is broadcast to the vertices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givenstats.functions.expressions import region_key

VERTEX_COLUMNS = ("group_id", "vertex_order", "long", "lat")


def rescale_fill(value: Column, lo: Column, hi: Column) -> Column:
    """Places a value between the bounds on a 0..1 scale: 0.5 when they are equal, NULL for NULL."""
    return (
        F.when(value.isNull(), F.lit(None).cast("double"))
        .when(hi == lo, F.lit(0.5))
        .otherwise((value - lo).cast("double") / (hi - lo).cast("double"))
    )


def attach_regions(metric: DataFrame, vertices: DataFrame, value: str) -> DataFrame:
    """Every vertex with its state's metric (NULL where none) and the fill scale.

    The scale's bounds are fitted over the states the map draws, so states
    absent from it do not move them. The metric has at most one row per state
    (51), so the bounds are a window over those few rows, and the scaled metric
    is broadcast to the vertices; the metric's own plan runs once.
    """
    drawn = vertices.select(F.col("region").alias("state")).distinct()
    on_map = metric.select("state", value).join(drawn, "state", "left_semi")
    everything = Window.partitionBy()
    scaled = on_map.select(
        "state",
        value,
        rescale_fill(F.col(value), F.min(value).over(everything), F.max(value).over(everything)).alias("fill"),
    )
    return vertices.select(F.col("region").alias("state"), *VERTEX_COLUMNS).join(
        F.broadcast(scaled), "state", "left"
    ).select("state", *VERTEX_COLUMNS, value, "fill")


def map_state_coverage(vertices: DataFrame, states: DataFrame) -> DataFrame:
    """Which states the map draws and which regions match no state.

    One row per state (``region`` NULL if the map lacks it, with zero counts)
    and one per unmatched region (``st_abbr`` NULL).
    """
    regions = vertices.groupBy("region").agg(
        F.count_distinct("group_id").alias("polygons"), F.count(F.lit(1)).alias("vertices")
    )
    keyed = states.select("st_abbr", region_key("st_name").alias("_key"))
    joined = keyed.join(regions, keyed["_key"] == regions["region"], "full_outer")
    return joined.select(
        "st_abbr",
        regions["region"].alias("region"),
        F.coalesce("polygons", F.lit(0).cast("bigint")).alias("polygons"),
        F.coalesce("vertices", F.lit(0).cast("bigint")).alias("vertices"),
    )
