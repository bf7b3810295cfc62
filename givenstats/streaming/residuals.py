"""Births in no state, followed delivery by delivery.

Each name, sex and year keeps the sum of its state counts and its national counts. A
delivery changes only the keys it names, so what it does to their residuals follows from
these kept sums and its own lines; earlier lines are not read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givenstats.operators.reconcile import KEY
from givenstats.sources.feed_lines import NATIONAL, STATE

SUMS = "state_sum bigint, nationals array<struct<total: int, lines: bigint>>"


def arrival_sums(lines: DataFrame) -> DataFrame:
    """What the loadable lines of each arrival bring to each key: ``state_sum`` and ``nationals``.

    ``nationals`` lists the national counts with the number of lines that give them.
    """
    national = F.when(F.col("feed") == NATIONAL, F.col("total")).alias("national")
    counted = (
        lines.where(F.col("reason").isNull())
        .groupBy(*KEY, "received_at", national)
        .agg(F.sum(F.when(F.col("feed") == STATE, F.col("total"))).alias("state_sum"), F.count(F.lit(1)).alias("lines"))
    )
    given = F.when(F.col("national").isNotNull(), F.struct(F.col("national").alias("total"), "lines"))
    return counted.groupBy(*KEY, "received_at").agg(
        F.coalesce(F.sum("state_sum"), F.lit(0)).alias("state_sum"), F.collect_list(given).alias("nationals")
    )


def _residual() -> Column:
    """The births in no state that ``nationals`` leave over ``state_sum``."""
    return F.aggregate(
        "nationals",
        F.lit(0).cast("bigint"),
        lambda found, x: found + F.greatest(x["total"] - F.col("state_sum"), F.lit(0)) * x["lines"],
    )


def followed(kept: DataFrame | None, arrivals: DataFrame) -> DataFrame:
    """Every arrival of every key with the sums up to it, and the residual before and after it.

    ``kept`` has one row of sums per key known before, and is None if there is no such key. ``last`` marks the row with a key's sums to keep.
    """
    if kept is not None:
        start = kept.select(*KEY, F.lit(None).cast("timestamp_ntz").alias("received_at"), "state_sum", "nationals")
        arrivals = start.unionByName(arrivals)
    order = Window.partitionBy(*KEY).orderBy("received_at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = arrivals.select(
        *KEY,
        "received_at",
        F.sum("state_sum").over(so_far).alias("state_sum"),
        F.flatten(F.collect_list("nationals").over(so_far)).alias("nationals"),
        F.lead(F.lit(False), 1, True).over(order).alias("last"),
    )
    residuals = sums.withColumn("new_residual", _residual())
    return residuals.withColumn("old_residual", F.lag("new_residual", 1, 0).over(order)).where("received_at IS NOT NULL")


def residual_rows(kept: DataFrame) -> DataFrame:
    """The residuals as labelled fact rows: one per national line that exceeds its key's state sum."""
    each = kept.select(*KEY, "state_sum", F.inline("nationals")).where(F.col("total") > F.col("state_sum"))
    repeated = each.withColumn("line", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("lines"))))
    return repeated.select(*KEY, F.lit(None).cast("string").alias("st_abbr"), (F.col("total") - F.col("state_sum")).cast("int").alias("total"))
