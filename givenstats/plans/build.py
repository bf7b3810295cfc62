"""The star-schema build: name dictionary and fact table from the two feeds.

Fact rows are every loadable state line (an empty state stays NULL) plus one
residual row, with no state, for every national line whose count exceeds the
sum of its key's state lines. Names are coded 1..N in byte order over both
feeds. The build is lazy except for the dictionary, which is materialised in
the shared checkpoint folder while its codes are assigned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givenstats.operators.dimensions import BROADCAST_MAX_ROWS, assign_name_codes, encode_names
from givenstats.operators.reconcile import KEY, reconcile_residuals
from givenstats.scratch import fresh_dir
from givenstats.sources.feed_lines import (
    arrivals,
    classify_feed_lines,
    quarantined,
    stage_classified,
    valid_national,
    valid_state,
)
from givenstats.states import states_dimension

FACT_COLUMNS = ("nm_code", "sex_code", "yob", "st_abbr", "total")


@dataclass
class StarSchema:
    """The tables a build produces; the last two are set when the build started from raw lines."""

    names: DataFrame
    registries: DataFrame
    states: DataFrame
    quarantine: DataFrame | None = None
    deliveries: DataFrame | None = None


def labelled_facts(national: DataFrame, state: DataFrame) -> DataFrame:
    """Fact rows still carrying labels: state rows first, then the residual rows."""
    state_rows = state.select(*KEY, "st_abbr", "total")
    return state_rows.unionByName(reconcile_residuals(national, state))


def coded_facts(facts: DataFrame, names: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Labelled facts as they are stored: with name codes and the stored types."""
    return encode_names(facts, names, max_broadcast_rows).select(
        "nm_code",
        "sex_code",
        F.col("yob").cast("smallint").alias("yob"),
        "st_abbr",
        F.col("total").cast("int").alias("total"),
    )


def star_schema(national: DataFrame, state: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> StarSchema:
    """Builds ``names`` and ``registries`` from typed national and state rows.

    ``national`` needs ``nm_label, sex_code, yob, total``; ``state`` also
    ``st_abbr``. Every row is taken as loadable.
    """
    spark = national.sparkSession
    names = assign_name_codes(national, state)
    registries = coded_facts(labelled_facts(national, state), names, max_broadcast_rows)
    return StarSchema(names=names, registries=registries, states=states_dimension(spark))


def parsed_lines(lines: DataFrame, stage_dir: str | None = None) -> DataFrame:
    """The lines parsed, checked and stored once, by default in a new folder in the shared checkpoint folder."""
    return stage_classified(classify_feed_lines(lines), stage_dir or fresh_dir(lines.sparkSession, "staged-lines"))


def build_star_schema(lines: DataFrame, stage_dir: str | None = None, parsed: DataFrame | None = None) -> StarSchema:
    """Builds the star schema from raw feed lines, setting invalid lines aside.

    The parsed and de-duplicated lines are first written to ``stage_dir`` (by
    default a new folder in the shared checkpoint folder) and every later step
    reads that compact table, so the raw feed is scanned and shuffled a single
    time however many outputs follow. Lines that ``parsed_lines`` has stored
    before can be given as ``parsed``.
    """
    classified = parsed_lines(lines, stage_dir) if parsed is None else parsed
    schema = star_schema(valid_national(classified), valid_state(classified))
    schema.quarantine = quarantined(classified)
    schema.deliveries = arrivals(lines)
    return schema


def encode_state_rows(lines: DataFrame) -> DataFrame:
    """Each loadable state line with its name replaced by the dictionary code."""
    classified = parsed_lines(lines)
    national, state = valid_national(classified), valid_state(classified)
    names = assign_name_codes(national, state)
    return encode_names(state, names).select(
        "member", "line_no", "nm_code", "sex_code", "yob", "st_abbr", "total"
    )
