"""Feed lines: the raw text of the national and state CSV feeds, one row per line.

A delivery is a set of members (files inside the two archives, or loose files).
Their lines arrive as rows ``member, line_no, line, archive, received_at``.
This module turns them into typed feed rows and a quarantine of the lines that
cannot be loaded, in one narrow pass plus one balanced de-duplication shuffle.

National members (``yobYYYY.txt``) carry ``name,sex,count``; the year comes
from the member name. State members carry ``state,sex,year,name,count``.
Documentation members (``*.pdf``) are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givenstats.functions.expressions import (
    INT_MAX,
    SHORT_MAX,
    classify_member,
    csv_fields,
    digits_within,
    fits_label,
    strip_carriage_return,
    year_from_member,
)
from givenstats.states import STATE_CODES

NATIONAL = "national"
STATE = "state"
SKIP = "skip"

# Reasons a line is quarantined, in the order the checks apply.
REASONS = ("fields", "state", "sex", "year", "name", "count")

#: Lines that a task parses, so that its memory does not grow with the feed.
LINES_PER_TASK = 100_000

#: Spark deals rows out to this many parsing tasks without holding them in memory first (its default
#: spark.shuffle.sort.bypassMergeThreshold). More tasks are made only once each has MOST_LINES_PER_TASK.
UNBUFFERED_TASKS = 200
MOST_LINES_PER_TASK = 5_000_000

NATIONAL_COLUMNS = ("member", "line_no", "nm_label", "sex_code", "yob", "total")
STATE_COLUMNS = ("member", "line_no", "nm_label", "sex_code", "yob", "st_abbr", "total")


def feed_text_lines(lines: DataFrame) -> DataFrame:
    """Every line of every non-documentation member, exactly as delivered.

    Loose files (NULL archive) are included, and carriage returns, blank and
    malformed lines are kept. A row repeating a member and line number is one line.
    """
    return (
        lines.where(~F.col("member").endswith(".pdf"))
        .select("archive", "member", "line_no", "line")
        .dropDuplicates(["member", "line_no"])
    )


def member_manifest(lines: DataFrame) -> DataFrame:
    """One row per delivered member: its archive, feed, year, line count and arrival time.

    The distinct line numbers are found with a shuffle keyed on member and line
    number, so a member holding a large share of all lines does not land in one
    task; the per-member count is then a map-side combined aggregate.
    """
    per_line = lines.select("member", "line_no", "archive", "received_at").dropDuplicates(
        ["member", "line_no"]
    )
    feed = classify_member("member")
    return (
        per_line.groupBy("member")
        .agg(
            F.max("archive").alias("archive"),
            F.count(F.lit(1)).alias("lines"),
            F.max("received_at").alias("received_at"),
        )
        .select(
            "member",
            "archive",
            feed.alias("feed"),
            F.when(feed == NATIONAL, year_from_member("member")).alias("yob"),
            "lines",
            "received_at",
        )
    )


def arrivals(lines: DataFrame) -> DataFrame:
    """``member, received_at``: when each delivered file arrived, by the latest of its lines."""
    return lines.groupBy("member").agg(F.max("received_at").alias("received_at"))


def feed_filter(feeds: Sequence[str]):
    """A predicate selecting the members of the given feeds, in a form Parquet can push down."""
    member = F.col("member")
    not_doc = ~member.endswith(".pdf")
    national = member.startswith("yob") & not_doc
    state = ~member.startswith("yob") & not_doc
    wanted = {NATIONAL: national, STATE: state}
    predicate = None
    for feed in feeds:
        predicate = wanted[feed] if predicate is None else predicate | wanted[feed]
    return predicate


def stage_classified(classified: DataFrame, folder: str) -> DataFrame:
    """Writes classified lines once, partitioned by feed, and returns the stored table.

    Every consumer of the lines (dictionary, state rows, state sums, residuals,
    quarantine) then reads this compact table instead of re-parsing and
    re-shuffling the raw feed. Files are kept short, as Spark packs few of them into one task.
    """
    classified.write.mode("overwrite").option("maxRecordsPerFile", LINES_PER_TASK).partitionBy("feed").parquet(folder)
    return classified.sparkSession.read.parquet(folder)


def task_count(n_lines: int) -> int:
    """How many tasks share so many lines."""
    return n_lines // LINES_PER_TASK + 1


def parsing_tasks(n_lines: int) -> int:
    """How many tasks parse so many lines, such that neither they nor the tasks that deal lines out to them need much memory."""
    return max(min(task_count(n_lines), UNBUFFERED_TASKS), n_lines // MOST_LINES_PER_TASK + 1)


def classify_feed_lines(lines: DataFrame, feeds: Sequence[str] = (NATIONAL, STATE), n_lines: int | None = None) -> DataFrame:
    """Parses and checks every non-blank line of the chosen feeds, once per line.

    Output columns: ``member, line_no, feed, received_at, nm_label, sex_code,
    yob, st_abbr, total, reason, line``. ``reason`` is NULL for a loadable line
    and otherwise names the first check it fails (see ``REASONS``); typed
    values are filled only for loadable lines and ``line`` only for the others,
    so stored lines are compact. The lines are counted first, unless ``n_lines`` tells
    about how many there are.
    """
    tasks = parsing_tasks(lines.count() if n_lines is None else n_lines)
    feed = classify_member("member")
    text = strip_carriage_return("line")
    staged = (
        # Copies of a line meet before it is parsed, which also spreads a feed that comes in few files.
        lines.where(feed_filter(feeds))
        .repartition(tasks, "member", "line_no")
        .select("member", "line_no", "line", "received_at", feed.alias("feed"), text.alias("_text"), F.when(feed == NATIONAL, year_from_member("member")).alias("_member_yob"))
        .where(F.col("_text") != "")
        # A column of its own, so that a line is split once however many fields are read.
        .withColumn("_fields", csv_fields("_text"))
    )
    fields = F.col("_fields")
    is_national = F.col("feed") == NATIONAL
    n_fields = F.size(fields)
    state = F.get(fields, 0)
    sex = F.get(fields, 1)
    year = F.get(fields, 2)
    name = F.when(is_national, F.get(fields, 0)).otherwise(F.get(fields, 3))
    count = F.when(is_national, F.get(fields, 2)).otherwise(F.get(fields, 4))

    reason = (
        F.when(n_fields < F.when(is_national, 3).otherwise(5), F.lit("fields"))
        .when(~is_national & ~((state == "") | state.isin(*STATE_CODES)), F.lit("state"))
        .when(~sex.isin("F", "M"), F.lit("sex"))
        .when(F.when(is_national, F.col("_member_yob").isNull()).otherwise(~digits_within(year, SHORT_MAX)), F.lit("year"))
        .when(~fits_label(name), F.lit("name"))
        .when(~digits_within(count, INT_MAX), F.lit("count"))
    )
    parsed = staged.select(
        "member",
        "line_no",
        "feed",
        "received_at",
        "line",
        name.alias("_name"),
        sex.alias("_sex"),
        F.when(is_national, F.col("_member_yob"))
        .otherwise(year.try_cast("smallint"))
        .alias("_yob"),
        F.when(~is_national & (state != ""), state).alias("_state"),
        count.try_cast("int").alias("_count"),
        reason.alias("reason"),
    )
    ok = F.col("reason").isNull()
    typed = parsed.select(
        "member",
        "line_no",
        "feed",
        "received_at",
        F.when(ok, F.col("_name")).alias("nm_label"),
        F.when(ok, F.col("_sex")).alias("sex_code"),
        F.when(ok, F.col("_yob")).alias("yob"),
        F.when(ok, F.col("_state")).alias("st_abbr"),
        F.when(ok, F.col("_count")).alias("total"),
        "reason",
        F.when(~ok, F.col("line")).alias("line"),
    )
    # Rows sharing a member and line number are whole copies of one line. One sort within the task
    # finds them: with first() over a string Spark sorts the rows, where distinct() would hold them in two
    # hash tables. As the sort begins with the feed, storing the lines by feed needs no other.
    keys = ["feed", "member", "line_no", *(c for c in typed.columns if c not in ("feed", "member", "line_no", "reason"))]
    return typed.groupBy(*keys).agg(F.first("reason").alias("reason")).select(*typed.columns)


def valid_national(classified: DataFrame) -> DataFrame:
    """Loadable national lines: ``member, line_no, nm_label, sex_code, yob, total``."""
    return classified.where((F.col("feed") == NATIONAL) & F.col("reason").isNull()).select(
        *NATIONAL_COLUMNS
    )


def valid_state(classified: DataFrame) -> DataFrame:
    """Loadable state lines: ``member, line_no, nm_label, sex_code, yob, st_abbr, total``."""
    return classified.where((F.col("feed") == STATE) & F.col("reason").isNull()).select(
        *STATE_COLUMNS
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """Lines that cannot be loaded: ``member, line_no, line, reason``."""
    return classified.where(F.col("reason").isNotNull()).select(
        "member", "line_no", "line", "reason"
    )


def parse_national_feed(lines: DataFrame) -> DataFrame:
    """The loadable national lines of a delivery, typed, with the year from the member name."""
    return valid_national(classify_feed_lines(lines, feeds=(NATIONAL,)))


def parse_state_feed(lines: DataFrame) -> DataFrame:
    """The loadable state lines of a delivery, typed and reordered to name, sex, year, state, count."""
    return valid_state(classify_feed_lines(lines, feeds=(STATE,)))


def quarantine_summary(classified: DataFrame) -> DataFrame:
    """Invalid lines per member and reason, with their line-number span and the member's arrival."""
    return (
        classified.where(F.col("reason").isNotNull())
        .groupBy("member", "reason")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.max("received_at").alias("received_at"),
        )
    )
