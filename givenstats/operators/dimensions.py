"""Dimension operators: dense name codes, code lookup and dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givenstats.scratch import checkpoint_root

# A dictionary with at most this many entries is broadcast to the fact side;
# larger ones are joined by a shuffle, where adaptive execution splits hot keys.
BROADCAST_MAX_ROWS = 2_000_000

_POSITION_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its low 33 bits


def dense_codes(values: DataFrame, column: str, code_column: str) -> DataFrame:
    """Numbers the distinct non-NULL values of ``column`` 1..N in ascending byte order.

    A global ``row_number`` would pull every value through one task. Instead the
    distinct values are range-partitioned and sorted within each partition, the
    rows are numbered inside their partition, and each partition's offset comes
    from the counts of the partitions before it (one small row per partition).
    The numbered partitions are checkpointed to the shared folder first, so the
    counts and the codes are computed from the same materialised layout.
    """
    checkpoint_root(values.sparkSession)
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    ranged = distinct.repartitionByRange(column).sortWithinPartitions(column)
    indexed = ranged.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_BITS)).alias("_pos"),
        column,
    ).checkpoint(eager=True)
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return indexed.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_pos") + 1).cast("int").alias(code_column),
        column,
    )


def assign_name_codes(national: DataFrame, state: DataFrame) -> DataFrame:
    """The name dictionary ``nm_code, nm_label``: distinct names of both feeds, coded 1..N by bytes."""
    labels = national.select("nm_label").unionByName(state.select("nm_label"))
    return dense_codes(labels, "nm_label", "nm_code")


def lookup_side(dictionary: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The dictionary, marked for broadcast only when a count shows it is small enough."""
    return F.broadcast(dictionary) if dictionary.count() <= max_rows else dictionary


def encode_names(rows: DataFrame, names: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Adds ``nm_code`` to rows by their exact ``nm_label``.

    A left join: a label missing from the dictionary gets a NULL code, which
    the not-null check then reports, rather than silently losing the row.
    """
    return rows.join(lookup_side(names, max_rows), "nm_label", "left")


def facts_with_labels(facts: DataFrame, names: DataFrame) -> DataFrame:
    """Fact rows with their name label; facts with unknown codes drop, codes with two labels repeat."""
    return facts.join(names.select("nm_code", "nm_label"), "nm_code", "inner")


def facts_with_states(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Fact rows with the state name; NULL and unknown state codes drop."""
    return facts.join(F.broadcast(states.select("st_abbr", "st_name")), "st_abbr", "inner").select(
        *facts.columns, "st_name"
    )


def filter_name_sex(facts: DataFrame, names: DataFrame, name: str | None, sex: str | None) -> DataFrame:
    """Fact rows of one name and sex, compared byte for byte, with the label attached.

    The name filter runs on the dictionary before the join, so only the codes
    of that label meet the fact table, which then need not be shuffled.
    """
    picked = names.select("nm_code", "nm_label")
    if name is not None:
        picked = lookup_side(picked.where(F.col("nm_label") == F.lit(name)))
    rows = facts if sex is None else facts.where(F.col("sex_code") == F.lit(sex))
    return rows.join(picked, "nm_code", "inner").select(*facts.columns, "nm_label")


def exclude_states(facts: DataFrame, codes: tuple[str, ...] = ("DC",)) -> DataFrame:
    """Drops rows of the given state codes, compared exactly; rows with no state drop too."""
    keep = F.col("st_abbr").isNotNull()
    if codes:
        keep = keep & ~F.col("st_abbr").isin(*codes)
    return facts.where(keep)
