"""Reconciliation of the national feed with the state feed.

The national feed counts every birth; the state feed only those it can place
in a state. Per name, sex and year the births the states do not explain become
residual rows with no state. The comparison is one-sided: equal or exceeded
national counts add nothing and never reduce state rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givenstats.functions.expressions import residual_amount

KEY = ["nm_label", "sex_code", "yob"]

#: Facts that a task compares, so that its memory does not grow with their number.
FACTS_PER_TASK = 1_000_000


def state_sums_by_key(state_rows: DataFrame) -> DataFrame:
    """State counts summed to the national grain: ``nm_label, sex_code, yob, state_sum, lines``.

    Every state line counts, DC and lines with no state included. The sum is a
    map-side combined aggregate, so a very common key shrinks to one row per
    partition before the shuffle.
    """
    return state_rows.groupBy(*KEY).agg(
        F.sum(F.col("total").cast("bigint")).alias("state_sum"),
        F.count(F.lit(1)).alias("lines"),
    )


def reconcile_residuals(national: DataFrame, state_rows: DataFrame) -> DataFrame:
    """One row per national line whose count exceeds its key's state sum.

    Columns ``nm_label, sex_code, yob, st_abbr, total``: the state is NULL and
    the total is the difference. A repeated national line is measured against
    the whole state sum each time.
    """
    sums = state_sums_by_key(state_rows).select(*KEY, "state_sum")
    diff = residual_amount("total", "state_sum")
    return (
        national.select(*KEY, "total")
        .join(sums, KEY, "left")
        .select(*KEY, diff.alias("_diff"))
        .where(F.col("_diff") > 0)
        .select(
            *KEY,
            F.lit(None).cast("string").alias("st_abbr"),
            F.col("_diff").cast("int").alias("total"),
        )
    )


def reconciliation_report(national: DataFrame, state_rows: DataFrame) -> DataFrame:
    """Each national line against its key's state sum, plus the keys only the states report.

    One full outer join of the national lines with the per-key state sums gives
    both parts: national lines with or without a sum, and sums with no national line.
    """
    sums = state_sums_by_key(state_rows).select(*KEY, "state_sum")
    nat = national.select(*KEY, "member", "line_no", F.col("total").alias("national"))
    joined = nat.join(sums, KEY, "full_outer")
    outcome = (
        F.when(F.col("member").isNull(), F.lit("state_only"))
        .when(F.col("state_sum").isNull(), F.lit("national_only"))
        .when(F.col("national") > F.col("state_sum"), F.lit("partial"))
        .when(F.col("national") == F.col("state_sum"), F.lit("equal"))
        .otherwise(F.lit("states_exceed"))
    )
    return joined.select(
        outcome.alias("outcome"),
        *KEY,
        "member",
        "line_no",
        "national",
        "state_sum",
        F.when(F.col("member").isNotNull(), residual_amount("national", "state_sum"))
        .cast("bigint")
        .alias("residual"),
    )


def reconciliation_summary(report: DataFrame) -> DataFrame:
    """Counts and volumes per reconciliation outcome."""
    return report.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("national").cast("bigint")).alias("national"),
        F.sum("state_sum").alias("state_sum"),
        F.coalesce(
            F.sum(F.when(F.col("residual") > 0, F.col("residual"))), F.lit(0).cast("bigint")
        ).alias("residual"),
    )


def repeated_feed_keys(national: DataFrame, state_rows: DataFrame) -> DataFrame:
    """Keys carried by two or more loadable lines, per feed.

    Repeated national keys double residuals and repeated state keys are stored
    twice, so both are worth a look before a load.
    """
    nat = (
        national.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= 2)
        .select(
            F.lit("national").alias("feed"),
            F.lit(None).cast("string").alias("st_abbr"),
            *KEY,
            "lines",
        )
    )
    st = (
        state_rows.groupBy("st_abbr", *KEY)
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= 2)
        .select(F.lit("state").alias("feed"), "st_abbr", *KEY, "lines")
    )
    return nat.unionByName(st)


def changed_totals(old: DataFrame, new: DataFrame, n_facts: int) -> DataFrame:
    """Totals per name, sex, year and state that differ: ``nm_label, sex_code, yob, st_abbr, old_total, new_total``.

    Both sides are labelled facts, about ``n_facts`` together. They are dealt out by key before they
    are summed: few facts share a key, so summing them earlier would only fill the memory of the tasks
    that attach the labels.
    """
    keys = [*KEY, "st_abbr"]

    def totals(facts: DataFrame, column: str) -> DataFrame:
        return facts.select("nm_label", "sex_code", F.col("yob").cast("int").alias("yob"), "st_abbr", F.col("total").cast("bigint").alias(column))

    both = totals(old, "old_total").unionByName(totals(new, "new_total"), allowMissingColumns=True)
    dealt = both.repartition(n_facts // FACTS_PER_TASK + 1, *keys)
    summed = dealt.groupBy(*keys).agg(F.sum("old_total").alias("old_total"), F.sum("new_total").alias("new_total"))
    return summed.where(~F.col("old_total").eqNullSafe(F.col("new_total")))
