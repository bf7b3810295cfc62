"""Reports on the star schema: counts, shares, top names and trends.

Each report takes the fact table (``nm_code, sex_code, yob, st_abbr, total``),
the name dimension (``nm_code, nm_label``) and, where needed, the state
dimension. Filters on sex and state are plain column predicates, so they reach
the Parquet scan. Where a report groups many names, facts are first summed per
name code, and only those partial sums meet the name dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givenstats.functions.expressions import format_label, narrow_total, region_key, share_ratio
from givenstats.operators.dimensions import filter_name_sex, lookup_side
from givenstats.states import STATE_CODES


def _state_codes(exclude: tuple[str, ...]) -> list[str]:
    return [c for c in STATE_CODES if c not in exclude]


def _with_state_name(df: DataFrame, states: DataFrame) -> DataFrame:
    return df.join(F.broadcast(states.select("st_abbr", "st_name")), "st_abbr", "inner")


def _code_multiplicity(names: DataFrame, name: str | None = None) -> DataFrame:
    """Codes (of one label, or all) with the number of dimension rows holding them.

    Joining partial sums to this and multiplying by the count equals joining
    every fact row to every matching dimension row.
    """
    picked = names if name is None else names.where(F.col("nm_label") == F.lit(name))
    return picked.groupBy("nm_code").agg(F.count(F.lit(1)).alias("_mult"))


def name_count_by_state(
    facts: DataFrame,
    names: DataFrame,
    states: DataFrame,
    name: str,
    sex: str,
    exclude: tuple[str, ...] = ("DC",),
    narrow: bool = True,
) -> DataFrame:
    """All-time count of one name and sex per state: ``state, total``.

    ``state`` is the lower-cased state name; ``total`` is NULL when every total
    is NULL or the sum does not fit 32 bits. States without the name have no row.
    """
    rows = filter_name_sex(
        facts.select("nm_code", "sex_code", "st_abbr", "total").where(
            F.col("st_abbr").isin(*_state_codes(exclude))
        ),
        names,
        name,
        sex,
    )
    summed = _with_state_name(rows, states).groupBy("st_abbr", "st_name").agg(F.sum("total").alias("total"))
    total = narrow_total("total") if narrow else F.col("total")
    return summed.select(region_key("st_name").alias("state"), total.alias("total"))


def sex_totals_by_state(
    facts: DataFrame, states: DataFrame, sex: str, exclude: tuple[str, ...] = ("DC",)
) -> DataFrame:
    """All registrations of one sex per state, over all names and years: ``state, total``."""
    rows = facts.where(
        (F.col("sex_code") == F.lit(sex)) & F.col("st_abbr").isin(*_state_codes(exclude))
    ).select("st_abbr", "total")
    return (
        _with_state_name(rows, states)
        .groupBy("st_abbr", "st_name")
        .agg(F.sum("total").alias("total"))
        .select(region_key("st_name").alias("state"), "total")
    )


def name_share_by_state(
    facts: DataFrame,
    names: DataFrame,
    states: DataFrame,
    name: str,
    sex: str,
    exclude: tuple[str, ...] = ("DC",),
) -> DataFrame:
    """Share of one name within its sex per state, over all years: ``state, prop``.

    One scan of the fact table yields both the numerator (rows of the name's
    codes) and the denominator (all rows of the sex, with no name join, so
    codes missing from the dictionary still count).
    """
    rows = facts.where(
        (F.col("sex_code") == F.lit(sex)) & F.col("st_abbr").isin(*_state_codes(exclude))
    ).select("nm_code", "st_abbr", "total")
    hits = lookup_side(_code_multiplicity(names, name))
    joined = rows.join(hits, "nm_code", "left")
    summed = joined.groupBy("st_abbr").agg(
        F.sum(F.col("total") * F.col("_mult")).alias("_num"),
        F.sum("total").alias("_den"),
        F.max(F.col("_mult").isNotNull()).alias("_has"),
    )
    return (
        _with_state_name(summed.where("_has"), states)
        .select(region_key("st_name").alias("state"), share_ratio("_num", "_den").alias("prop"))
    )


def state_name_totals(facts: DataFrame, names: DataFrame, states: DataFrame, sex: str | None = None) -> DataFrame:
    """All-time totals per state, label and sex: ``st_abbr, nm_label, sex_code, total`` (64-bit).

    DC is included; NULL and unknown states drop. Facts are summed per state,
    code and sex before the name join, so the join sees one row per group.
    """
    rows = facts.where(F.col("st_abbr").isin(*STATE_CODES))
    if sex is not None:
        rows = rows.where(F.col("sex_code") == F.lit(sex))
    partial = rows.groupBy("st_abbr", "nm_code", "sex_code").agg(F.sum("total").alias("_t"))
    labelled = partial.join(names.select("nm_code", "nm_label"), "nm_code", "inner")
    return labelled.groupBy("st_abbr", "nm_label", "sex_code").agg(F.sum("_t").alias("total"))


def _top_order():
    return [
        F.col("st_abbr").asc(),
        F.col("total").desc_nulls_last(),
        F.col("nm_label").asc_nulls_last(),
    ]


def top_state_names(facts: DataFrame, names: DataFrame, states: DataFrame, sex: str = "F", k: int = 10) -> DataFrame:
    """The first ``k`` state-and-name totals of one sex, by state code then total descending.

    The limit is global, not per state: ``pos, st_abbr, nm_label, total``. The
    sort and limit plan as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition.
    """
    totals = state_name_totals(facts, names, states, sex).select("st_abbr", "nm_label", "total")
    first = totals.orderBy(*_top_order()).limit(k)
    return first.select(
        F.row_number().over(Window.orderBy(*_top_order())).cast("int").alias("pos"),
        "st_abbr",
        "nm_label",
        "total",
    )


def top_names_each_state(facts: DataFrame, names: DataFrame, states: DataFrame, sex: str = "F", k: int = 10) -> DataFrame:
    """The ``k`` largest names of one sex within every state: ``st_abbr, place, nm_label, total``.

    The rank filter lets Spark keep only the best ``k`` rows per state in each
    partition before the shuffle by state, so a large state never gathers all
    its names in one task.
    """
    totals = state_name_totals(facts, names, states, sex).select("st_abbr", "nm_label", "total")
    w = Window.partitionBy("st_abbr").orderBy(F.col("total").desc_nulls_last(), F.col("nm_label").asc_nulls_last())
    return (
        totals.withColumn("place", F.row_number().over(w))
        .where(F.col("place") <= k)
        .select("st_abbr", F.col("place").cast("int").alias("place"), "nm_label", "total")
    )


def name_trend(facts: DataFrame, names: DataFrame, name: str, min_year: int = 1880, narrow: bool = True) -> DataFrame:
    """Yearly totals of one name, one series per sex: ``yob, sex, total``, by year and sex.

    There is no state join, so births attributed to no state count too.
    """
    rows = filter_name_sex(
        facts.select("nm_code", "sex_code", "yob", "total").where(F.col("yob") >= F.lit(min_year)),
        names,
        name,
        None,
    )
    summed = rows.groupBy("yob", "sex_code").agg(F.sum("total").alias("total"))
    total = narrow_total("total") if narrow else F.col("total")
    return summed.select("yob", F.col("sex_code").alias("sex"), total.alias("total")).orderBy("yob", "sex")


def name_trends_all(facts: DataFrame, names: DataFrame, min_year: int = 1880) -> DataFrame:
    """Yearly totals of every name and sex at once: ``nm_label, yob, sex_code, total`` (64-bit)."""
    partial = (
        facts.where(F.col("yob") >= F.lit(min_year))
        .groupBy("nm_code", "yob", "sex_code")
        .agg(F.sum("total").alias("_t"))
    )
    labelled = partial.join(names.select("nm_code", "nm_label"), "nm_code", "inner")
    return labelled.groupBy("nm_label", "yob", "sex_code").agg(F.sum("_t").alias("total"))


def yearly_totals_by_sex(facts: DataFrame, names: DataFrame) -> DataFrame:
    """Registrations per year and sex over all known names: ``yob, sex_code, total`` (64-bit)."""
    partial = facts.groupBy("nm_code", "yob", "sex_code").agg(F.sum("total").alias("_t"))
    joined = partial.join(_code_multiplicity(names), "nm_code", "inner")
    return joined.groupBy("yob", "sex_code").agg(F.sum(F.col("_t") * F.col("_mult")).alias("total"))


def unattributed_by_year(facts: DataFrame) -> DataFrame:
    """Per year and sex, all registrations and those attributed to no state, with their share."""
    summed = facts.groupBy("yob", "sex_code").agg(
        F.sum("total").alias("total"),
        F.coalesce(F.sum(F.when(F.col("st_abbr").isNull(), F.col("total"))), F.lit(0).cast("bigint")).alias(
            "unattributed"
        ),
    )
    return summed.select("yob", "sex_code", "total", "unattributed", share_ratio("unattributed", "total").alias("share"))


def name_share_by_state_all(
    facts: DataFrame, names: DataFrame, states: DataFrame, exclude: tuple[str, ...] = ("DC",)
) -> DataFrame:
    """Share of every name within its sex in every state: ``state, nm_label, sex_code, prop``.

    Facts are read once and summed per state, code and sex. The denominator is the sum of these
    sums per state and sex, taken before names are joined, so codes without a name count too.
    """
    everyone = Window.partitionBy("st_abbr", "sex_code")
    partial = (
        facts.where(F.col("st_abbr").isin(*_state_codes(exclude)))
        .groupBy("st_abbr", "nm_code", "sex_code")
        .agg(F.sum("total").alias("_t"))
        .withColumn("_den", F.sum("_t").over(everyone))
    )
    shares = (
        partial.join(names.select("nm_code", "nm_label"), "nm_code", "inner")
        .groupBy("st_abbr", "nm_label", "sex_code")
        .agg(F.sum("_t").alias("_num"), F.max("_den").alias("_den"))
    )
    return _with_state_name(shares, states).select(
        region_key("st_name").alias("state"),
        "nm_label",
        "sex_code",
        share_ratio("_num", "_den").alias("prop"),
    )


def format_count_labels(counts: DataFrame, decimals: int = 0) -> DataFrame:
    """Adds legend labels to ``state, total`` rows: thousands separated by '.', no exponent."""
    return counts.select("state", "total", format_label("total", decimals).alias("label"))
