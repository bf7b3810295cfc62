"""Changes to a published warehouse: a further delivery, corrected counts, a withdrawn file, and repair."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givenstats.functions.expressions import INT_MAX, LABEL_MAX_CHARS, SHORT_MAX, residual_amount
from givenstats.operators.dimensions import dense_codes, lookup_side
from givenstats.operators.reconcile import KEY, reconcile_residuals, state_sums_by_key
from givenstats.plans.build import FACT_COLUMNS, coded_facts, labelled_facts, parsed_lines
from givenstats.scratch import staged
from givenstats.sources import warehouse
from givenstats.sources.feed_lines import arrivals, quarantined, valid_national, valid_state
from givenstats.states import STATE_CODES


def load_delivery(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Loads a further delivery into the warehouse at ``root`` and returns the fact rows added.

    The lines are checked and reconciled among themselves. Names that the warehouse holds keep
    their codes; new ones get the next free codes in byte order. Stored rows stay as they are.
    A file whose name is among the stored deliveries was loaded before and adds nothing.
    """
    stored = warehouse.read_tables(spark, root)
    deliveries = staged(arrivals(lines).join(stored.deliveries, "member", "left_anti"), "new-deliveries")
    if deliveries.isEmpty():
        return stored.registries.limit(0)
    fresh = lines.join(deliveries.select("member"), "member", "left_semi")
    classified = parsed_lines(fresh)
    national, state = valid_national(classified), valid_state(classified)
    labels = national.select("nm_label").unionByName(state.select("nm_label"))
    last = stored.names.agg(F.coalesce(F.max("nm_code"), F.lit(0))).first()[0]
    new = dense_codes(labels.join(stored.names, "nm_label", "left_anti"), "nm_label", "nm_code")
    new = staged(new.withColumn("nm_code", F.col("nm_code") + last), "new-names")
    facts = coded_facts(labelled_facts(national, state), stored.names.unionByName(new))
    return warehouse.append(spark, root, new, facts, quarantined(classified), deliveries)


def counts_in_force(national: DataFrame, received: DataFrame) -> DataFrame:
    """``nm_label, sex_code, yob, total``: the national count of each key by the file received last that carries it."""
    by_member = national.groupBy(*KEY, "member").agg(F.sum("total").alias("total"))
    latest = F.max(F.struct("received_at", "member", "total")).alias("latest")
    return by_member.join(received, "member").groupBy(*KEY).agg(latest).select(*KEY, "latest.total")


def corrected_residuals(national: DataFrame, state: DataFrame, received: DataFrame) -> DataFrame:
    """Keys that several files count nationally: ``nm_label, sex_code, yob, member, old_residual, new_residual``.

    Only the lines of ``member``, the file received last, count from now on. On equal arrival the
    greater file name is taken. ``old_residual`` sums the births in no state over all lines of the
    key and ``new_residual`` over the lines in force, repeated ones included.
    """
    sums = state_sums_by_key(state).select(*KEY, "state_sum")
    amount = F.greatest(residual_amount("total", "state_sum"), F.lit(0))
    by_member = national.join(sums, KEY, "left").groupBy(*KEY, "member").agg(F.sum(amount).alias("residual"))
    latest = F.max(F.struct("received_at", "member", "residual"))
    keys = by_member.join(received, "member").groupBy(*KEY).agg(latest.alias("latest"), F.sum("residual").alias("old_residual"), F.count(F.lit(1)).alias("members"))
    return keys.where("members > 1").select(*KEY, "latest.member", "old_residual", F.col("latest.residual").alias("new_residual"))


def apply_corrections(spark: SparkSession, root: str, lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Replaces the residuals of nationally counted keys that a later file corrects, and returns those keys.

    ``lines`` are the lines the warehouse was built from; see ``corrected_residuals`` for the result.
    The stored rows without a state of a corrected key give way to its lines without a state and to
    its residuals in force; all other rows stay. If that changes nothing, nothing is published.
    ``parsed`` are these lines as ``parsed_lines`` stored them, if it did; else they are parsed here.
    """
    classified = parsed_lines(lines) if parsed is None else parsed
    national, state, received = valid_national(classified), valid_state(classified), arrivals(lines)
    corrected = staged(corrected_residuals(national, state, received), "corrections")

    stored = warehouse.read_tables(spark, root)
    current = national.join(corrected.select(*KEY, "member"), [*KEY, "member"], "left_semi")
    own_state = state.join(corrected, KEY, "left_semi")
    stateless = own_state.where("st_abbr IS NULL").select(*KEY, "st_abbr", "total")
    new = staged(coded_facts(stateless.unionByName(reconcile_residuals(current, own_state)), stored.names), "corrected-facts")

    codes = coded_facts(corrected.select(*KEY, F.lit(None).cast("string").alias("st_abbr"), F.lit(0).alias("total")), stored.names)
    keys = ["nm_code", "sex_code", "yob"]
    old = stored.registries.where("st_abbr IS NULL").join(codes.select(*keys), keys, "left_semi")
    if old.select(*FACT_COLUMNS).exceptAll(new).isEmpty() and new.exceptAll(old.select(*FACT_COLUMNS)).isEmpty():
        return corrected
    kept = stored.registries.where("st_abbr IS NULL").join(codes.select(*keys), keys, "left_anti")
    facts = stored.registries.where("st_abbr IS NOT NULL").unionByName(kept).unionByName(new)
    warehouse.publish(spark, root, stored.names, facts, stored.states, quarantined(classified), stored.deliveries)
    return corrected


def withdraw_delivery(spark: SparkSession, root: str, lines: DataFrame, member: str, parsed: DataFrame | None = None) -> warehouse.Published:
    """Takes one delivered file back out of the warehouse that was built from ``lines``.

    Births that only this file placed in a state are without a state again. Names keep their codes, also
    those that no fact uses any more. A file that is not among the stored deliveries changes nothing.
    ``parsed`` are these lines as ``parsed_lines`` stored them, if it did; else they are parsed here.
    """
    stored = warehouse.read_tables(spark, root)
    delivered = F.col("member") == F.lit(member)
    if stored.deliveries.where(delivered).isEmpty():
        return stored
    others = stored.deliveries.where(~delivered)
    if parsed is None:
        parsed = parsed_lines(lines.join(others, "member", "left_semi"))
    classified = parsed.join(others.select("member"), "member", "left_semi")
    facts = coded_facts(labelled_facts(valid_national(classified), valid_state(classified)), stored.names)
    return warehouse.publish(spark, root, stored.names, facts, stored.states, quarantined(classified), others)


@dataclass
class Repaired:
    """Tables that keep all rules, and the facts set aside with the ``reason``."""

    names: DataFrame
    registries: DataFrame
    quarantine: DataFrame


def repair_tables(names: DataFrame, facts: DataFrame) -> Repaired:
    """Keeps the facts that satisfy every rule, under new codes; nothing is corrected.

    A code is usable if it stands for exactly one label and that label fits. The labels of usable codes
    are numbered anew from 1 in byte order, so two codes of one label become one. A fact set aside
    has the first reason that holds: 'name', 'sex', 'year', 'state' or 'total'.
    """
    usable = names.groupBy("nm_code").agg(F.min("nm_label").alias("nm_label"), F.max("nm_label").alias("last"))
    fits = F.length(F.rtrim("nm_label")) <= LABEL_MAX_CHARS
    usable = staged(usable.where((F.col("nm_label") == F.col("last")) & fits & F.col("nm_code").isNotNull()).drop("last"), "usable-codes")
    renamed = staged(dense_codes(usable, "nm_label", "nm_code"), "repaired-names")
    codes = usable.join(renamed.withColumnRenamed("nm_code", "new_code"), "nm_label").select("nm_code", "new_code")

    def outside(column: str, bound: int):
        return F.coalesce(~F.col(column).between(-bound - 1, bound), F.lit(True))

    reason = (
        F.when(F.col("new_code").isNull(), "name")
        .when(F.coalesce(~F.col("sex_code").isin("F", "M"), F.lit(True)), "sex")
        .when(outside("yob", SHORT_MAX), "year")
        .when(~F.col("st_abbr").isin(*STATE_CODES), "state")
        .when(outside("total", INT_MAX), "total")
    )
    checked = facts.join(lookup_side(codes), "nm_code", "left").withColumn("reason", reason)
    kept = checked.where("reason IS NULL").select(
        F.col("new_code").alias("nm_code"), "sex_code", F.col("yob").cast("smallint").alias("yob"), "st_abbr", F.col("total").cast("int").alias("total")
    )
    return Repaired(renamed.select("nm_code", "nm_label"), kept, checked.where("reason IS NOT NULL").select(*FACT_COLUMNS, "reason"))
