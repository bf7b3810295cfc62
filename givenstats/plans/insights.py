"""What names tell: ranks, coverage, likely birth years and sex, habits of states, yearly changes, forecasts and spellings."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givenstats.scratch import staged
from givenstats.states import STATE_CODES


def name_rank_by_year(facts: DataFrame, names: DataFrame) -> DataFrame:
    """Each name's place within its year and sex: ``area, yob, sex_code, nm_label, total, place``.

    Area ``US`` holds all births, also those of no known state; each state is an area too.
    Names with equal totals share a place. Names without a label or total have none.
    """
    keys = ["st_abbr", "yob", "sex_code"]
    per_code = facts.groupBy("nm_code", *keys).agg(F.sum("total").alias("total"))
    labels = names.where(F.col("nm_label").isNotNull()).select("nm_code", "nm_label")
    per_name = per_code.join(labels, "nm_code").groupBy("nm_label", *keys).agg(F.sum("total").alias("total"))
    # Every sum counts for the whole country and, where the state is known, for the state.
    areas = F.when(F.col("st_abbr").isin(*STATE_CODES), F.array(F.lit("US"), "st_abbr")).otherwise(F.array(F.lit("US")))
    in_areas = per_name.withColumn("area", F.explode(areas)).groupBy("area", "yob", "sex_code", "nm_label").agg(F.sum("total").alias("total"))
    order = Window.partitionBy("area", "yob", "sex_code").orderBy(F.desc("total"))
    ranked = in_areas.where(F.col("total").isNotNull()).withColumn("place", F.rank().over(order).cast("bigint"))
    return ranked.select("area", "yob", "sex_code", "nm_label", "total", "place")


def state_coverage_by_year(national: DataFrame, state: DataFrame) -> DataFrame:
    """Which share of each year's national count every state explains: ``st_abbr, yob, state_total, national_total, share``.

    A state that delivered nothing for a year has total 0 there. ``share`` is NULL in years
    without national counts.
    """
    nation = national.groupBy("yob").agg(F.sum("total").alias("national_total"))
    years = nation.join(state.select("yob").distinct(), "yob", "full").where(F.col("yob").isNotNull())
    grid = years.withColumn("st_abbr", F.explode(F.array(*map(F.lit, STATE_CODES))))
    states = state.groupBy("st_abbr", "yob").agg(F.sum("total").alias("state_total"))
    totals = grid.join(states, ["st_abbr", "yob"], "left").fillna(0, ["state_total", "national_total"])
    share = F.try_divide(F.col("state_total").cast("double"), F.col("national_total").cast("double"))
    return totals.select("st_abbr", "yob", "state_total", "national_total", share.alias("share"))


def birth_years_by_name(facts: DataFrame, names: DataFrame) -> DataFrame:
    """The likely sex and birth years of bearers of a name.

    ``yob_q1``, ``yob_median`` and ``yob_q3`` are the first years by whose end a quarter, half
    and three quarters of them were born; ``sex_share`` is the share of the sex among them.
    Only labelled names, sexes F and M, years from 1880 and positive counts are used.
    """
    valid = facts.where("sex_code IN ('F', 'M') AND yob >= 1880 AND total > 0")
    per_code = valid.groupBy("nm_code", "sex_code", "yob").agg(F.sum("total").alias("total"))
    labels = names.where(F.col("nm_label").isNotNull()).select("nm_code", "nm_label")
    yearly = per_code.join(labels, "nm_code").groupBy("nm_label", "sex_code", "yob").agg(F.sum("total").alias("births"))
    bearers = Window.partitionBy("nm_label", "sex_code")
    counted = yearly.withColumn("total", F.sum("births").over(bearers)).withColumn("born", F.sum("births").over(bearers.orderBy("yob")))
    quarters = [F.min(F.when(4 * F.col("born") >= n * F.col("total"), F.col("yob"))).alias(c) for n, c in enumerate(("yob_q1", "yob_median", "yob_q3"), 1)]
    found = counted.groupBy("nm_label", "sex_code", "total").agg(*quarters)
    share = F.col("total") / F.sum("total").over(Window.partitionBy("nm_label")).cast("double")
    return found.select("nm_label", "sex_code", "total", share.alias("sex_share"), "yob_q1", "yob_median", "yob_q3")


def distinctive_names_by_state(facts: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names per state and sex that are most typical of the state.

    ``ratio`` compares a name's share of the state's births with its share over all states;
    ``score`` weighs its logarithm by the share in the state, so that rare names don't lead.
    Only labelled names, positive counts and known states are used.
    """
    valid = facts.where((F.col("total") > 0) & F.col("st_abbr").isin(*STATE_CODES))
    per_code = valid.groupBy("nm_code", "sex_code", "st_abbr").agg(F.sum("total").alias("total"))
    labels = names.where(F.col("nm_label").isNotNull()).select("nm_code", "nm_label")
    in_state = per_code.join(labels, "nm_code").groupBy("nm_label", "sex_code", "st_abbr").agg(F.sum("total").alias("total"))
    named = in_state.withColumn("everywhere", F.sum("total").over(Window.partitionBy("nm_label", "sex_code")))
    births = in_state.groupBy("sex_code", "st_abbr").agg(F.sum("total").alias("state_births"))
    births = births.withColumn("births", F.sum("state_births").over(Window.partitionBy("sex_code")))
    share = F.col("total") / F.col("state_births")
    ratio = share / (F.col("everywhere") / F.col("births"))
    scored = named.join(births, ["sex_code", "st_abbr"]).withColumn("ratio", ratio).withColumn("score", share * F.log("ratio"))
    order = Window.partitionBy("st_abbr", "sex_code").orderBy(F.desc("score"), "nm_label")
    placed = scored.where("ratio > 1").withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    return placed.select("st_abbr", "sex_code", "place", "nm_label", "total", "ratio", "score")


def rising_and_falling_names(facts: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names per year and sex that gained (``up``) and lost (``down``) most against the year before.

    A name without registrations in a year counts as 0 there. Years whose predecessor has no
    rows for the sex are left out.
    """
    per_code = facts.groupBy("nm_code", "sex_code", F.col("yob").cast("int").alias("yob")).agg(F.sum("total").alias("total"))
    labels = names.where(F.col("nm_label").isNotNull()).select("nm_code", "nm_label")
    yearly = per_code.join(labels, "nm_code").groupBy("nm_label", "sex_code", "yob").agg(F.coalesce(F.sum("total"), F.lit(0)).alias("total"))
    none = F.lit(0).cast("bigint")
    # Each sum counts for its own year and, as the previous one, for the next.
    both = F.inline(F.array(F.struct("yob", "total", none.alias("previous")), F.struct((F.col("yob") + 1).alias("yob"), none.alias("total"), F.col("total").alias("previous"))))
    paired = yearly.select("nm_label", "sex_code", both).groupBy("nm_label", "sex_code", "yob").agg(F.sum("total").alias("total"), F.sum("previous").alias("previous"))
    years = yearly.select("sex_code", "yob").distinct()
    compared = years.join(years.withColumn("yob", F.col("yob") + 1), ["sex_code", "yob"])
    changed = paired.join(compared, ["sex_code", "yob"]).withColumn("change", F.col("total") - F.col("previous")).where("change <> 0")
    changed = changed.withColumn("direction", F.when(F.col("change") > 0, "up").otherwise("down"))
    order = Window.partitionBy("yob", "sex_code", "direction").orderBy(F.desc(F.abs("change")), "nm_label")
    placed = changed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    return placed.select("yob", "sex_code", "direction", "place", "nm_label", "total", "previous", "change")


def _plain_spelling(name: str) -> str:
    """The name in lower case without accents, apostrophes and outer spaces."""
    letters = (c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn" and c not in "'\u2019")
    return "".join(letters).strip(" ").lower()


def _plain_spellings(names: pa.Array) -> pa.Array:
    return pa.array([None if n is None else _plain_spelling(n) for n in names.to_pylist()], pa.string())


def name_variants(national: DataFrame, state: DataFrame) -> DataFrame:
    """Names that differ from another one only in case, accents, apostrophes or outer spaces.

    Both feeds need ``nm_label``, ``total`` and ``pending``, which marks lines that wait to be
    loaded. Each spelling gets its totals in both feeds.
    """
    count, none = F.col("total").cast("bigint"), F.lit(0).cast("bigint")
    rows = national.select("nm_label", "pending", count.alias("national_total"), none.alias("state_total")).unionByName(
        state.select("nm_label", "pending", none.alias("national_total"), count.alias("state_total"))
    )
    totals = rows.groupBy("nm_label").agg(F.sum("national_total").alias("national_total"), F.sum("state_total").alias("state_total"), F.max("pending").alias("pending"))
    keyed = totals.withColumn("variant_key", F.arrow_udf(_plain_spellings, "string")("nm_label"))
    counted = keyed.withColumn("spellings", F.count("*").over(Window.partitionBy("variant_key")))
    return counted.where("spellings > 1").select("variant_key", "nm_label", "spellings", "national_total", "state_total", "pending")


def names_changing_sex(facts: DataFrame, names: DataFrame) -> DataFrame:
    """Decades in which a name passed from mostly girls to mostly boys or back: ``nm_label, decade, from_sex, to_sex, female, male``.

    Decades without the name, or with as many girls as boys, are passed over. Only labelled names, sexes
    F and M, years from 1880 and positive counts are used.
    """
    valid = facts.where("sex_code IN ('F', 'M') AND yob >= 1880 AND total > 0").withColumn("decade", (F.col("yob") - F.col("yob") % 10).cast("int"))
    per_code = valid.groupBy("nm_code", "decade").agg(*(F.sum(F.when(F.col("sex_code") == sex, F.col("total")).otherwise(0)).alias(c) for sex, c in (("F", "female"), ("M", "male"))))
    labels = names.where(F.col("nm_label").isNotNull()).select("nm_code", "nm_label")
    sums = per_code.join(labels, "nm_code").groupBy("nm_label", "decade").agg(F.sum("female").alias("female"), F.sum("male").alias("male"))
    decided = sums.where("female <> male").withColumn("to_sex", F.when(F.col("female") > F.col("male"), "F").otherwise("M"))
    before = F.lag("to_sex").over(Window.partitionBy("nm_label").orderBy("decade"))
    return decided.withColumn("from_sex", before).where("from_sex <> to_sex").select("nm_label", "decade", "from_sex", "to_sex", "female", "male")


def state_similarity(facts: DataFrame, names: DataFrame) -> DataFrame:
    """How alike any two states name their children: ``state_a, state_b, overlap, shared_names``.

    ``overlap`` sums the smaller of the two states' shares over all names, girls' and boys' apart: 1 if
    both name alike, 0 if they have no name in common. Only labelled names, positive counts and known
    states are used.
    """
    valid = facts.where((F.col("total") > 0) & F.col("st_abbr").isin(*STATE_CODES))
    per_code = valid.groupBy("nm_code", "sex_code", "st_abbr").agg(F.sum("total").alias("total"))
    labels = names.where(F.col("nm_label").isNotNull()).select("nm_code", "nm_label")
    sums = per_code.join(labels, "nm_code").groupBy("nm_label", "sex_code", "st_abbr").agg(F.sum("total").alias("total"))
    births = sums.groupBy("st_abbr").agg(F.sum("total").alias("births"))
    shares = sums.join(births, "st_abbr").select("nm_label", "sex_code", F.struct("st_abbr", (F.col("total") / F.col("births")).alias("share")).alias("state"))
    # A name has at most 51 states, so its pairs are bounded whatever the number of facts.
    states = shares.groupBy("nm_label", "sex_code").agg(F.array_sort(F.collect_list("state")).alias("states"))
    pairs = states.select(F.posexplode("states").alias("i", "a"), "states").select("a", F.explode(F.expr("slice(states, i + 2, 51)")).alias("b"))
    common = pairs.groupBy(F.col("a.st_abbr").alias("state_a"), F.col("b.st_abbr").alias("state_b")).agg(
        F.sum(F.least("a.share", "b.share")).alias("overlap"), F.count(F.lit(1)).alias("shared_names")
    )
    known = births.select(F.col("st_abbr").alias("state_a"), F.explode(F.array(*map(F.lit, STATE_CODES))).alias("state_b"))
    every = known.where("state_a < state_b").join(births.select(F.col("st_abbr").alias("state_b")), "state_b", "left_semi")
    return every.join(common, ["state_a", "state_b"], "left").fillna(0, ["overlap", "shared_names"]).select("state_a", "state_b", "overlap", "shared_names")


def _areas(national: DataFrame, state: DataFrame) -> DataFrame:
    """Lines per ``area``, ``yob`` and name: the whole country by the national lines, each known state by its own."""
    columns = ["yob", "nm_label", "total"]
    rows = national.select(F.lit("US").alias("area"), *columns).unionByName(state.where(F.col("st_abbr").isNotNull()).select(F.col("st_abbr").alias("area"), *columns))
    return rows.groupBy("area", "yob", "nm_label").agg(F.count(F.lit(1)).alias("lines"), F.sum("total").alias("total"))


def preview_delivery(stored: tuple[DataFrame, DataFrame], pending: tuple[DataFrame, DataFrame]) -> DataFrame:
    """What a waiting delivery brings to each area and year, against the year before.

    Both arguments are the national and the state lines. Columns ``area, yob, lines, total, previous_total, names,
    new_names, missing_names``: ``new_names`` were never stored for the area, ``missing_names`` were stored for the
    year before and are not delivered now. An area that delivers nothing has zeros.
    """
    old, new = _areas(*stored), _areas(*pending)
    years = pending[0].select("yob").union(pending[1].select("yob")).distinct()
    grid = years.withColumn("area", F.explode(F.array(F.lit("US"), *map(F.lit, STATE_CODES))))
    known = old.select("area", "nm_label").distinct().withColumn("known", F.lit(True))
    previous = old.select("area", (F.col("yob") + 1).cast("smallint").alias("yob"), "nm_label", F.col("total").alias("previous_total")).join(years, "yob", "left_semi")
    met = new.join(known, ["area", "nm_label"], "left").join(previous, ["area", "yob", "nm_label"], "full_outer")
    delivered = F.col("lines").isNotNull()
    counts = met.groupBy("area", "yob").agg(
        F.sum("lines").alias("lines"),
        F.sum("total").alias("total"),
        F.sum("previous_total").alias("previous_total"),
        F.count_if(delivered).alias("names"),
        F.count_if(delivered & F.col("known").isNull()).alias("new_names"),
        F.count_if(~delivered).alias("missing_names"),
    )
    found = ["lines", "total", "previous_total", "names", "new_names", "missing_names"]
    return grid.join(counts, ["area", "yob"], "left").fillna(0, found).select("area", "yob", *found)


#: Weights that the latest year may have in a forecast, and the number of years that decide between them.
LATEST_WEIGHTS = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
TRIAL_YEARS = 5


def forecast_next_year(counts: DataFrame) -> DataFrame:
    """How often each name will be given next year, and what the same method said for the last known year.

    ``counts`` holds ``nm_label, sex_code, yob, total``. The forecast is a mean of all earlier years in which each
    year weighs less than the one after it by a fixed factor. The factor is the one that came closest in the
    ``TRIAL_YEARS`` before the year to forecast. Columns ``nm_label, sex_code, yob, previous, actual, forecast``.
    """
    last = counts.agg(F.max("yob")).first()[0]
    if last is None:
        last = 0
    targets = F.sequence(F.greatest(F.col("yob").cast("int"), F.lit(last - TRIAL_YEARS)), F.lit(last + 1))
    age = F.col("target") - F.col("yob")
    forecasts = [F.sum(F.when(age > 0, F.col("total") * w * F.pow(F.lit(1 - w), age - 1)).otherwise(0.0)).alias(f"at_{i}") for i, w in enumerate(LATEST_WEIGHTS)]
    tried = counts.withColumn("target", F.explode(targets)).groupBy("nm_label", "sex_code", "target").agg(
        F.sum(F.when(age == 0, F.col("total")).otherwise(0)).alias("actual"),
        F.sum(F.when(age == 1, F.col("total")).otherwise(0)).alias("previous"),
        F.min("yob").alias("first"),
        *forecasts,
    )
    tried = staged(tried.where("first < target").drop("first"), "forecasts")
    weights = range(len(LATEST_WEIGHTS))
    missed = tried.where(F.col("target") <= last).groupBy("target").agg(*(F.sum(F.abs(F.col(f"at_{i}") - F.col("actual"))).alias(f"missed_{i}") for i in weights))
    # At most one row per trial year, each counting for the later years to forecast.
    later = missed.withColumn("yob", F.explode(F.array(F.lit(last), F.lit(last + 1)))).where(F.col("target").between(F.col("yob") - TRIAL_YEARS, F.col("yob") - 1))
    best = later.groupBy("yob").agg(F.array_min(F.array(*(F.struct(F.sum(f"missed_{i}"), F.lit(i).alias("weight")) for i in weights)))["weight"].alias("weight"))
    rows = tried.where(F.col("target") >= last).withColumnRenamed("target", "yob").join(best, "yob", "left")
    forecast = F.get(F.array(*(f"at_{i}" for i in weights)), F.coalesce("weight", F.lit(len(LATEST_WEIGHTS) // 2)))
    return rows.select(
        "nm_label", "sex_code", F.col("yob").cast("smallint").alias("yob"), "previous", F.when(F.col("yob") == last, F.col("actual")).alias("actual"), forecast.alias("forecast")
    )
