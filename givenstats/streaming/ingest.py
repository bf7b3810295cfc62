"""Streaming ingest of feed lines into the star schema.

Feed lines arrive as files in a landing folder, in arrival order. Each
micro-batch is parsed and checked like the batch build, de-duplicated against
everything stored so far by (member, line number), and appended to a line
store partitioned by batch id. The sums that residuals are made of are kept per
name, sex and year, and a batch renews those of the keys it names. Publishing
takes the state lines and the kept sums; names are coded densely anew, so it is
best done once a catch-up has ended.

Restarts are safe: the stream's checkpoint records which files each batch
took, and a replayed batch overwrites its own partitions, so no line and no
change of a residual is lost or stored twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from givenstats.operators.dimensions import BROADCAST_MAX_ROWS, dense_codes
from givenstats.operators.reconcile import KEY
from givenstats.plans.build import coded_facts
from givenstats.scratch import path_exists, staged
from givenstats.sources import warehouse
from givenstats.sources.feed_lines import arrivals, classify_feed_lines, quarantined, task_count, valid_state
from givenstats.states import states_dimension
from givenstats.streaming import residuals

FEED_LINES_DDL = "member string, line_no bigint, line string, archive string, received_at timestamp_ntz"
CHANGES_DDL = "received_at timestamp_ntz, nm_label string, sex_code string, yob smallint, old_residual bigint, new_residual bigint"


def feed_line_stream(
    spark: SparkSession, landing: str, schema: str = FEED_LINES_DDL, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Feed-line files of a landing folder as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _latest(sums: DataFrame) -> DataFrame:
    """The sums of each key as the last batch that named it left them."""
    latest = F.max_by(F.struct("state_sum", "nationals"), "batch_id").alias("latest")
    return sums.groupBy(*KEY).agg(latest).select(*KEY, "latest.*")


@dataclass
class FeedIngest:
    """Incremental build of the warehouse at ``root`` from a stream of feed lines.

    Layout below ``root``: ``lines`` (checked lines), ``sums`` (kept per key) and ``changes`` (of
    residuals), each with one partition per batch, ``warehouse`` (published versions) and
    ``checkpoint`` (stream progress).
    """

    root: str
    publish_each_batch: bool = False

    @property
    def warehouse_path(self) -> str:
        return f"{self.root}/warehouse"

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        """A stored table; without any batch yet, or with batches that had nothing to store, it is empty."""
        schemas = {
            "lines": classify_feed_lines(spark.createDataFrame([], FEED_LINES_DDL), n_lines=0).schema,
            "sums": T.StructType.fromDDL(f"nm_label string, sex_code string, {residuals.SUMS}, yob smallint"),
            "changes": T.StructType.fromDDL(CHANGES_DDL),
        }
        schema = schemas[table].add("batch_id", "long")
        path = f"{self.root}/{table}"
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, table: str, batch_id: int, *partitions: str) -> None:
        numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        writer = numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id", *partitions).parquet(f"{self.root}/{table}")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Stores the batch's new lines and what they do to the residuals of their keys."""
        spark = batch.sparkSession
        # A line that is delivered twice is one line, whenever its copies arrive.
        members = staged(batch.groupBy("member").agg(F.count(F.lit(1)).alias("lines")), "batch-members")
        n_lines = members.agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]
        fresh = classify_feed_lines(batch, n_lines=n_lines).dropDuplicates(["member", "line_no"])
        earlier = self._read(spark, "lines").where(F.col("batch_id") < batch_id).select("member", "line_no")
        earlier = earlier.join(members, "member", "left_semi")
        if n_lines <= BROADCAST_MAX_ROWS:  # then only the lines that come again are shuffled, not all earlier ones
            earlier = earlier.join(F.broadcast(batch.select("member", "line_no")), ["member", "line_no"], "left_semi")
        fresh = fresh.join(earlier, ["member", "line_no"], "left_anti")
        self._write(fresh.sortWithinPartitions("member", "line_no"), "lines", batch_id)
        self._follow(spark, batch_id, task_count(n_lines))
        if self.publish_each_batch:
            self.publish(spark)

    def _follow(self, spark: SparkSession, batch_id: int, tasks: int) -> None:
        """Renews the sums of the keys that a stored batch names, and records how their residuals change."""
        # Dealt out by key once, the lines are summed and followed where they are.
        lines = self._read(spark, "lines").where((F.col("batch_id") == batch_id) & F.col("reason").isNull())
        sums = residuals.arrival_sums(lines.select(*KEY, "received_at", "feed", "total", "reason").repartition(tasks, *KEY))
        earlier, touched = self._read(spark, "sums").where(F.col("batch_id") < batch_id), None
        if not earlier.isEmpty():
            sums = staged(sums, "arrival-sums")
            years = [r.yob for r in sums.select("yob").distinct().collect()]
            touched = _latest(earlier.where(F.col("yob").isin(years)).join(sums.select(*KEY).distinct(), KEY, "left_semi"))
        after = staged(residuals.followed(touched, sums), "followed-sums")
        self._write(after.where("last").select("nm_label", "sex_code", "state_sum", "nationals", "yob"), "sums", batch_id, "yob")
        changed = after.where("old_residual <> new_residual")
        self._write(changed.select("received_at", *KEY, "old_residual", "new_residual"), "changes", batch_id)

    def residual_changes(self, spark: SparkSession) -> DataFrame:
        """Each arrival's changes: ``received_at, nm_label, sex_code, yob, old_residual, new_residual``.

        An arrival that two batches share counts as one.
        """
        found = self._read(spark, "changes")
        batches = found.groupBy("received_at").agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"))
        shared = staged(batches.where("first < last").select("received_at"), "shared-arrivals")
        whole = found.join(shared, "received_at", "left_semi").groupBy("received_at", *KEY).agg(
            F.min_by("old_residual", "batch_id").alias("old_residual"), F.max_by("new_residual", "batch_id").alias("new_residual")
        )
        single = found.join(shared, "received_at", "left_anti").select(*whole.columns)
        return single.unionByName(whole.where("old_residual <> new_residual"))

    def publish(self, spark: SparkSession) -> warehouse.Published:
        """Publishes names and registries as all stored lines give them."""
        lines = self._read(spark, "lines")
        sums = staged(_latest(self._read(spark, "sums")), "kept-sums")
        names = dense_codes(sums, "nm_label", "nm_code")
        facts = valid_state(lines).select(*KEY, "st_abbr", "total").unionByName(residuals.residual_rows(sums))
        return warehouse.publish(
            spark, self.warehouse_path, names, coded_facts(facts, names), states_dimension(spark), quarantined(lines), arrivals(lines)
        )

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Starts the ingest; with ``available_now`` it stops once the landed files are processed."""
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", f"{self.root}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def catch_up(self, stream: DataFrame) -> warehouse.Published:
        """Takes in all files that have landed, then publishes once."""
        self.start(stream).awaitTermination()
        return self.publish(stream.sparkSession)

    def published(self, spark: SparkSession) -> warehouse.Published | None:
        return warehouse.read_tables(spark, self.warehouse_path)
