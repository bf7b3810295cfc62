"""Stored warehouse tables and their refresh.

A warehouse folder holds published versions of ``names``, ``states`` and
``registries`` (plus the quarantine and the ``deliveries`` that went into them)
and a commit log. A publish writes a complete new version; an append adds one
partition, named for its load, to the tables of the current version. Both
validate what they wrote and only then add one row to the commit log. Readers take
the newest version and those of its loads that are in the log. So ``names`` and
``registries`` always change together, a failed or interrupted write changes
nothing, and a rerun produces the same tables.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givenstats.operators.constraints import assert_valid
from givenstats.scratch import path_exists
from givenstats.states import states_dimension

#: The columns and types of the stored tables.
TABLES = {
    "names": "nm_code int, nm_label string",
    "states": "st_abbr string, st_name string",
    "registries": "nm_code int, sex_code string, yob smallint, st_abbr string, total int",
}
#: One row per delivered file whose lines are in the warehouse.
DELIVERIES = "member string, received_at timestamp_ntz"

_COMMITS = "version string, load string, committed_at timestamp"


@dataclass
class Published:
    version: str
    names: DataFrame
    states: DataFrame
    registries: DataFrame
    deliveries: DataFrame | None = None


def _version_dir(root: str, version: str) -> str:
    return f"{root}/versions/{version}"


def _fresh_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    """The rows of the newest version in the commit log: one per load."""
    log = f"{root}/commits"
    if not path_exists(spark, log):
        return None
    rows = spark.read.schema(_COMMITS).parquet(log)
    return rows.join(rows.agg(F.max("version").alias("version")), "version")


def _loaded(spark: SparkSession, root: str, version: str, table: str, loads: list[str]) -> DataFrame:
    """The rows that some loads brought to a table."""
    base = f"{_version_dir(root, version)}/{table}"
    return spark.read.option("basePath", base).parquet(*(f"{base}/load={load}" for load in loads)).drop("load")


def read_tables(spark: SparkSession, root: str) -> Published | None:
    """The current ``names``, ``states``, ``registries`` and ``deliveries``, or None if nothing is published."""
    commits = _commits(spark, root)
    rows = commits.sort("committed_at").collect() if commits is not None else []
    if not rows:
        return None
    version, loads = rows[0].version, [r.load for r in rows]
    tables = {name: _loaded(spark, root, version, name, loads) for name in ("names", "registries", "deliveries")}
    return Published(version, states=_loaded(spark, root, version, "states", loads[:1]), **tables)


def _store(spark: SparkSession, root: str, version: str, load: str, tables: dict[str, DataFrame]) -> None:
    for name, rows in tables.items():
        rows.write.mode("errorifexists").parquet(f"{_version_dir(root, version)}/{name}/load={load}")


def _commit(spark: SparkSession, root: str, version: str, load: str) -> None:
    row = spark.range(1).select(F.lit(version).alias("version"), F.lit(load).alias("load"), F.current_timestamp().alias("committed_at"))
    row.coalesce(1).write.mode("append").parquet(f"{root}/commits")


def is_populated(names: DataFrame) -> DataFrame:
    """One row, ``populated``: whether the name dimension holds any row. Reads at most one row."""
    return names.limit(1).agg((F.count(F.lit(1)) > 0).alias("populated"))


def publish(
    spark: SparkSession,
    root: str,
    names: DataFrame,
    registries: DataFrame,
    states: DataFrame,
    quarantine: DataFrame | None = None,
    deliveries: DataFrame | None = None,
) -> Published:
    """Writes a new version, validates it from storage, then commits it."""
    version, load = _fresh_id(), _fresh_id()
    if deliveries is None:
        deliveries = spark.createDataFrame([], DELIVERIES)
    tables = {"names": names, "states": states, "registries": registries, "deliveries": deliveries}
    _store(spark, root, version, load, tables | ({"quarantine": quarantine} if quarantine is not None else {}))
    assert_valid(_loaded(spark, root, version, "names", [load]), _loaded(spark, root, version, "registries", [load]))
    _commit(spark, root, version, load)
    return read_tables(spark, root)


def append(
    spark: SparkSession, root: str, names: DataFrame, registries: DataFrame, quarantine: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Adds names and facts to the current version together, and returns the facts added.

    Nothing stored is rewritten. The new facts are validated against all names,
    and all names with each other, before the addition counts.
    """
    stored, load = read_tables(spark, root), _fresh_id()
    _store(spark, root, stored.version, load, {"names": names, "registries": registries, "quarantine": quarantine, "deliveries": deliveries})
    added = _loaded(spark, root, stored.version, "registries", [load])
    assert_valid(stored.names.unionByName(_loaded(spark, root, stored.version, "names", [load])), added)
    _commit(spark, root, stored.version, load)
    return added


def ensure_tables(spark: SparkSession, root: str) -> Published:
    """The stored tables; on first use they are created with their types, empty but for the states."""
    existing = read_tables(spark, root)
    if existing is not None:
        return existing
    empty = {name: spark.createDataFrame([], columns) for name, columns in TABLES.items()}
    return publish(spark, root, empty["names"], empty["registries"], states_dimension(spark))


def refresh(spark: SparkSession, root: str, build, mode: str = "replace", stored: Published | None = None) -> Published:
    """Reloads the warehouse from a build, as the refresh mode says.

    ``build`` is a function returning a ``StarSchema``; it is called only when
    a load happens. ``"skip"`` leaves a populated warehouse untouched (a
    warehouse whose names table is absent or empty is loaded). ``"replace"``
    builds, validates and then swaps ``names`` and ``registries`` together,
    keeping the stored ``states``. An invalid build raises and leaves the
    published version as it was. Tables that lie elsewhere can be given as
    ``stored``; they are read where they are, and ``root`` takes what replaces them.
    """
    if mode not in ("skip", "replace"):
        raise ValueError(f"unknown refresh mode: {mode!r}")
    existing = stored or read_tables(spark, root)
    if mode == "skip" and existing is not None and not existing.names.isEmpty():
        return existing
    schema = build()
    states = existing.states if existing is not None else schema.states
    return publish(spark, root, schema.names, schema.registries, states, schema.quarantine, schema.deliveries)


def table_columns(published: Published) -> DataFrame:
    """One row per column of the stored tables: ``table_name, position, column_name, column_type, row_count``."""
    parts = []
    for name in TABLES:
        rows: DataFrame = getattr(published, name)
        columns = F.array(*(F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.lit(t).alias("column_type")) for i, (c, t) in enumerate(rows.dtypes, 1)))
        counted = rows.agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counted.select(F.lit(name).alias("table_name"), F.inline(columns), "row_count"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def table_summary(published: Published) -> DataFrame:
    """``table_name, row_count, total_sum`` for the three stored tables."""
    names = published.names.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("names").alias("table_name"), "row_count", F.lit(None).cast("bigint").alias("total_sum")
    )
    states = published.states.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("states").alias("table_name"), "row_count", F.lit(None).cast("bigint").alias("total_sum")
    )
    facts = published.registries.agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.col("total").cast("bigint")).alias("total_sum")
    ).select(F.lit("registries").alias("table_name"), "row_count", "total_sum")
    return names.unionByName(states).unionByName(facts)


def write_names(names: DataFrame, path: str) -> DataFrame:
    """Stores a name dimension as it is, replacing an earlier copy, and returns it read back."""
    names.write.mode("overwrite").parquet(path)
    return names.sparkSession.read.parquet(path)


def append_registries(rows: DataFrame, path: str) -> None:
    """Appends fact rows to a stored fact table: rows with a state first, then those without."""
    rows.where(F.col("st_abbr").isNotNull()).write.mode("append").parquet(path)
    rows.where(F.col("st_abbr").isNull()).write.mode("append").parquet(path)
