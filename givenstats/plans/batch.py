"""Logged report requests answered in bulk.

Instead of running one report per request, requests are reduced to their
distinct parameters, every distinct parameter set is computed once by joins
against the fact table, and the answers are joined back to the requests. Work
therefore grows with the number of distinct parameter sets, not with the
number of requests, and repeated requests each still get their own rows.
Parameters are used exactly as logged: no trimming or case folding, and a NULL
name or sex matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givenstats.functions.expressions import narrow_total, region_key, share_ratio
from givenstats.plans.maps import rescale_fill
from givenstats.plans.reports import state_name_totals
from givenstats.scratch import staged
from givenstats.states import STATE_CODES

DEFAULT_MIN_YEAR = 1880

OUTPUT_COLUMNS = (
    ("request_id", "bigint"),
    ("report", "string"),
    ("pos", "int"),
    ("state", "string"),
    ("st_abbr", "string"),
    ("nm_label", "string"),
    ("yob", "int"),
    ("sex", "string"),
    ("total", "bigint"),
    ("prop", "double"),
    ("fill", "double"),
)


def _requests(requests: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    return requests.where(F.col("report").isin(*kinds))


def _state_codes(exclude: tuple[str, ...]) -> list[str]:
    return [c for c in STATE_CODES if c not in exclude]


def _param_codes(reqs: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct (name, sex) parameters with the codes of that name."""
    params = reqs.where(F.col("nm_label").isNotNull() & F.col("sex_code").isNotNull()).select(
        "nm_label", "sex_code"
    ).distinct()
    return params.join(names.select("nm_code", "nm_label"), "nm_label", "inner")


def _name_state_sums(reqs: DataFrame, facts: DataFrame, names: DataFrame, exclude: tuple[str, ...]) -> DataFrame:
    """Per distinct (name, sex) and state: the all-time sum of the name's fact rows."""
    rows = facts.where(F.col("st_abbr").isin(*_state_codes(exclude))).select(
        "nm_code", "sex_code", "st_abbr", "total"
    )
    return (
        rows.join(_param_codes(reqs, names), ["nm_code", "sex_code"], "inner")
        .groupBy("nm_label", "sex_code", "st_abbr")
        .agg(F.sum("total").alias("_num"))
    )


def _with_state(df: DataFrame, states: DataFrame) -> DataFrame:
    return df.join(
        F.broadcast(states.select("st_abbr", region_key("st_name").alias("state"))), "st_abbr", "inner"
    )


def count_by_state_requests(
    requests: DataFrame, facts: DataFrame, names: DataFrame, states: DataFrame, exclude: tuple[str, ...] = ("DC",)
) -> DataFrame:
    """Every count-by-state request answered: ``request_id, state, total``."""
    reqs = _requests(requests, ("count_by_state",)).select("request_id", "nm_label", "sex_code")
    sums = _name_state_sums(reqs, facts, names, exclude)
    return _with_state(reqs.join(sums, ["nm_label", "sex_code"], "inner"), states).select(
        "request_id", "state", narrow_total("_num").alias("total")
    )


def _state_metrics(
    reqs: DataFrame, facts: DataFrame, names: DataFrame, states: DataFrame, exclude: tuple[str, ...]
) -> DataFrame:
    """Per request and state: ``request_id, st_abbr, state, total, prop`` for count and share reports."""
    sums = _name_state_sums(reqs, facts, names, exclude)
    sexes = reqs.where(F.col("sex_code").isNotNull()).select("sex_code").distinct()
    denominators = (
        facts.where(F.col("st_abbr").isin(*_state_codes(exclude)))
        .join(sexes, "sex_code", "left_semi")
        .groupBy("sex_code", "st_abbr")
        .agg(F.sum("total").alias("_den"))
    )
    per_param = sums.join(denominators, ["sex_code", "st_abbr"], "left")
    joined = reqs.join(per_param, ["nm_label", "sex_code"], "inner")
    return _with_state(joined, states).select(
        "request_id",
        "report",
        "st_abbr",
        "state",
        narrow_total("_num").cast("bigint").alias("total"),
        share_ratio("_num", "_den").alias("prop"),
    )


def trend_requests(requests: DataFrame, facts: DataFrame, names: DataFrame) -> DataFrame:
    """Every trend request answered: ``request_id, yob, sex, total``; sex is not a trend parameter."""
    reqs = _requests(requests, ("trend",)).select(
        "request_id",
        "nm_label",
        F.coalesce(F.col("min_year").cast("int"), F.lit(DEFAULT_MIN_YEAR)).alias("_min_year"),
    )
    floors = reqs.where(F.col("nm_label").isNotNull()).groupBy("nm_label").agg(F.min("_min_year").alias("_floor"))
    codes = floors.join(names.select("nm_code", "nm_label"), "nm_label", "inner")
    per_name = (
        facts.select("nm_code", "yob", "sex_code", "total")
        .join(codes, "nm_code", "inner")
        .where(F.col("yob") >= F.col("_floor"))
        .groupBy("nm_label", "yob", "sex_code")
        .agg(F.sum("total").alias("_t"))
    )
    return (
        reqs.join(per_name, "nm_label", "inner")
        .where(F.col("yob") >= F.col("_min_year"))
        .select("request_id", "yob", F.col("sex_code").alias("sex"), narrow_total("_t").alias("total"))
    )


def _map_requests(metrics: DataFrame, reqs: DataFrame, states: DataFrame, vertices: DataFrame, value: str) -> DataFrame:
    """Map tables for many requests: each request's metric and fill for every region that the map draws.

    A region that matches no state keeps its row, without values. The outlines are the
    same for every request, so readers join them on the region when they draw.
    """
    drawn = vertices.select(F.col("region").alias("state")).distinct()
    codes = states.select(region_key("st_name").alias("state"), "st_abbr")
    # A map has a few dozen regions, whatever the number of requests.
    regions = [F.struct(F.lit(r.state).alias("state"), F.lit(r.st_abbr).alias("st_abbr")) for r in drawn.join(codes, "state", "left").collect()]
    grid = reqs.select("request_id", "report", F.inline(F.array(*regions))) if regions else reqs.select("request_id", "report", F.lit("").alias("state"), F.lit("").alias("st_abbr")).limit(0)
    per_region = grid.join(metrics.select("request_id", "st_abbr", value), ["request_id", "st_abbr"], "left")
    bounds = per_region.groupBy("request_id").agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    fill = rescale_fill(F.col(value), F.col("_lo"), F.col("_hi")).alias("fill")
    return per_region.join(bounds, "request_id", "inner").select("request_id", "report", "state", "st_abbr", value, fill)


def _top_names(requests: DataFrame, facts: DataFrame, names: DataFrame, states: DataFrame) -> DataFrame:
    """Top-k requests: the first k state-and-name totals of the request's sex, numbered by pos."""
    reqs = _requests(requests, ("top_names",)).where(F.col("sex_code").isNotNull() & F.col("k").isNotNull())
    max_k = reqs.agg(F.max("k")).first()[0]
    if max_k is None or max_k <= 0:
        return reqs.select("request_id", "report", F.lit(None).cast("int").alias("pos")).limit(0)
    sexes = reqs.select("sex_code").distinct()
    totals = state_name_totals(facts, names, states).join(sexes, "sex_code", "left_semi")
    # Names are ranked within their state; the states before it, 51 at most for a sex, shift the rank.
    sizes = totals.groupBy("sex_code", "st_abbr").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("sex_code").orderBy("st_abbr")) - F.col("_n")
    offsets = sizes.select("sex_code", "st_abbr", before.alias("_before"))
    order = Window.partitionBy("sex_code", "st_abbr").orderBy(F.col("total").desc_nulls_last(), F.col("nm_label").asc_nulls_last())
    ranked = totals.withColumn("pos", F.row_number().over(order)).join(offsets, ["sex_code", "st_abbr"])
    ranked = ranked.withColumn("pos", F.col("pos") + F.col("_before")).where(F.col("pos") <= F.lit(int(max_k)))
    return reqs.select("request_id", "report", "sex_code", "k").join(ranked, "sex_code", "inner").where(
        F.col("pos") <= F.col("k")
    ).select("request_id", "report", F.col("pos").cast("int").alias("pos"), "st_abbr", "nm_label", "total", F.col("sex_code").alias("sex"))


def _shape(df: DataFrame) -> DataFrame:
    present = set(df.columns)
    return df.select(
        *[
            (F.col(name) if name in present else F.lit(None)).cast(kind).alias(name)
            for name, kind in OUTPUT_COLUMNS
        ]
    )


def report_requests(
    requests: DataFrame,
    facts: DataFrame,
    names: DataFrame,
    states: DataFrame,
    vertices: DataFrame,
    exclude: tuple[str, ...] = ("DC",),
) -> DataFrame:
    """All logged requests of the six report kinds in one job, in one long table.

    Columns are the union of the reports' columns (see ``OUTPUT_COLUMNS``);
    each row fills those of its report kind. All reports but
    the trends sum over the years, so these sums are taken and stored once for all of them.
    """
    sums = facts.groupBy("nm_code", "sex_code", "st_abbr").agg(F.sum("total").alias("total"))
    sums = staged(sums, "state-sums")
    state_reqs = _requests(requests, ("count_by_state", "share_by_state", "count_map", "share_map")).select(
        "request_id", "report", "nm_label", "sex_code"
    )
    metrics = _state_metrics(state_reqs, sums, names, states, exclude)
    counts = metrics.where(F.col("report") == "count_by_state").select("request_id", "report", "state", "st_abbr", "total")
    shares = metrics.where(F.col("report") == "share_by_state").select("request_id", "report", "state", "st_abbr", "prop")
    count_maps = _map_requests(
        metrics.where(F.col("report") == "count_map"),
        _requests(requests, ("count_map",)).select("request_id", "report"),
        states,
        vertices,
        "total",
    )
    share_maps = _map_requests(
        metrics.where(F.col("report") == "share_map"),
        _requests(requests, ("share_map",)).select("request_id", "report"),
        states,
        vertices,
        "prop",
    )
    trends = trend_requests(requests, facts, names).withColumn("report", F.lit("trend"))
    tops = _top_names(requests, sums, names, states)
    parts = [counts, shares, count_maps, share_maps, trends, tops]
    result = _shape(parts[0])
    for part in parts[1:]:
        result = result.unionByName(_shape(part))
    return result
