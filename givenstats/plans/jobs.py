"""Runnable jobs: each reads the tables of a data folder and returns its result.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
file per table (``feed_lines``, ``name_codes``, ``registry_facts``,
``map_vertices``, ``report_requests``). Report parameters default to the
values of the standard report calls (the name 'Alexa', girls, ten rows).
Jobs that store tables write below a new folder in the shared checkpoint
folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givenstats.operators import constraints as C
from givenstats.operators import dimensions as D
from givenstats.operators import reconcile as R
from givenstats.plans import insights
from givenstats.plans import batch, maps, reports, updates
from givenstats.plans.build import build_star_schema, encode_state_rows, parsed_lines
from givenstats.scratch import fresh_dir
from givenstats.sources import bulk_text, warehouse
from givenstats.sources import feed_lines as FL
from givenstats.states import states_dimension

NAME = "Alexa"
SEX = "F"
K = 10
MIN_YEAR = 1880

FACTS_DDL = "nm_code bigint, sex_code string, yob int, st_abbr string, total bigint"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _facts(spark, data_dir):
    return table(spark, data_dir, "registry_facts")


def _names(spark, data_dir):
    return table(spark, data_dir, "name_codes")


def _lines(spark, data_dir):
    return table(spark, data_dir, "feed_lines")


def _valid_feeds(spark, data_dir, lines="feed_lines"):
    """Loadable national and state lines, parsed once into a staged table both read."""
    classified = parsed_lines(table(spark, data_dir, lines))
    return FL.valid_national(classified), FL.valid_state(classified)


# --- integrity rules over the stored warehouse -------------------------------------------


def check_name_fk(spark, data_dir):
    return C.check_name_fk(_facts(spark, data_dir), _names(spark, data_dir))


def check_state_fk(spark, data_dir):
    return C.check_state_fk(_facts(spark, data_dir))


def check_sex_domain(spark, data_dir):
    return C.check_sex_domain(_facts(spark, data_dir))


def check_unique(spark, data_dir):
    return C.check_unique(_names(spark, data_dir))


def check_not_null(spark, data_dir):
    return C.check_not_null(_names(spark, data_dir), _facts(spark, data_dir), "name_codes", "registry_facts")


def check_type_bounds(spark, data_dir):
    return C.check_type_bounds(_names(spark, data_dir), _facts(spark, data_dir), "name_codes", "registry_facts")


def validate_warehouse(spark, data_dir):
    return C.validate_warehouse(_names(spark, data_dir), _facts(spark, data_dir))


# --- feed lines ---------------------------------------------------------------------------


def feed_text_lines(spark, data_dir):
    return FL.feed_text_lines(_lines(spark, data_dir))


def member_manifest(spark, data_dir):
    return FL.member_manifest(_lines(spark, data_dir))


def parse_national_feed(spark, data_dir):
    return FL.parse_national_feed(_lines(spark, data_dir))


def parse_state_feed(spark, data_dir):
    return FL.parse_state_feed(_lines(spark, data_dir))


def validate_feed_lines(spark, data_dir):
    """The quarantine: invalid lines with their reason, also written as a table."""
    rejected = FL.quarantined(FL.classify_feed_lines(_lines(spark, data_dir)))
    path = fresh_dir(spark, "quarantine")
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def quarantine_summary(spark, data_dir):
    return FL.quarantine_summary(FL.classify_feed_lines(_lines(spark, data_dir)))


# --- dictionary, reconciliation and build --------------------------------------------------


def assign_name_codes(spark, data_dir):
    national, state = _valid_feeds(spark, data_dir)
    return D.assign_name_codes(national, state)


def encode_state_rows_job(spark, data_dir):
    return encode_state_rows(_lines(spark, data_dir))


def state_sums_by_key(spark, data_dir):
    return R.state_sums_by_key(parse_state_feed(spark, data_dir))


def reconcile_residuals(spark, data_dir):
    national, state = _valid_feeds(spark, data_dir)
    return R.reconcile_residuals(national, state)


def reconciliation_report(spark, data_dir):
    national, state = _valid_feeds(spark, data_dir)
    return R.reconciliation_report(national, state)


def reconciliation_summary(spark, data_dir):
    national, state = _valid_feeds(spark, data_dir)
    return R.reconciliation_summary(R.reconciliation_report(national, state))


def repeated_feed_keys(spark, data_dir):
    national, state = _valid_feeds(spark, data_dir)
    return R.repeated_feed_keys(national, state)


def build_star_schema_job(spark, data_dir):
    """Builds from the feed, validates, publishes names, states, registries and quarantine together."""
    root = fresh_dir(spark, "warehouse")
    lines = _lines(spark, data_dir)
    published = warehouse.refresh(
        spark, root, lambda: build_star_schema(lines, stage_dir=f"{root}/staging/lines"), mode="replace"
    )
    return published.registries


def _fresh_build(spark, data_dir):
    return build_star_schema(_lines(spark, data_dir))


def feed_name_count_by_state(spark, data_dir):
    schema = _fresh_build(spark, data_dir)
    return reports.name_count_by_state(schema.registries, schema.names, schema.states, NAME, SEX)


def feed_name_trend(spark, data_dir):
    schema = _fresh_build(spark, data_dir)
    return reports.name_trend(schema.registries, schema.names, NAME, MIN_YEAR)


def refresh_diff(spark, data_dir):
    """Per name, sex, year and state: stored totals against a fresh build, where they differ."""
    facts, schema = _facts(spark, data_dir), _fresh_build(spark, data_dir)
    old = D.facts_with_labels(facts, _names(spark, data_dir))
    new = D.facts_with_labels(schema.registries, schema.names)
    return R.changed_totals(old, new, facts.count() + _lines(spark, data_dir).count())


def _stored(spark, data_dir):
    """The stored warehouse (name_codes, registry_facts), read where it lies."""
    return warehouse.Published("stored", _names(spark, data_dir), states_dimension(spark), _facts(spark, data_dir))


def refresh_replace(spark, data_dir):
    return warehouse.table_summary(_refresh(spark, data_dir, "replace"))


def refresh_skip(spark, data_dir):
    return warehouse.table_summary(_refresh(spark, data_dir, "skip"))


def _refresh(spark, data_dir, mode):
    return warehouse.refresh(spark, fresh_dir(spark, "warehouse"), lambda: _fresh_build(spark, data_dir), mode, _stored(spark, data_dir))


def ensure_tables(spark, data_dir):
    """First use of a warehouse: its tables are created, then loaded from the feeds."""
    root = fresh_dir(spark, "warehouse")
    created = warehouse.table_columns(warehouse.ensure_tables(spark, root)).withColumnRenamed("row_count", "rows_created")
    loaded = warehouse.refresh(spark, root, lambda: _fresh_build(spark, data_dir), mode="skip")
    rows = warehouse.table_columns(loaded).select("table_name", "column_name", F.col("row_count").alias("rows_loaded"))
    return created.join(rows, ["table_name", "column_name"]).select(
        "table_name", "position", "column_name", "column_type", "rows_created", "rows_loaded"
    )


def _published_feeds(spark, data_dir):
    """A new warehouse that holds what the feeds give, and the parsed lines that it was built from."""
    root, lines = fresh_dir(spark, "warehouse"), _lines(spark, data_dir)
    parsed = parsed_lines(lines)
    warehouse.refresh(spark, root, lambda: build_star_schema(lines, parsed=parsed))
    return root, parsed


def load_next_year(spark, data_dir):
    """The fact rows that the waiting delivery adds to the published warehouse."""
    root, _ = _published_feeds(spark, data_dir)
    return updates.load_delivery(spark, root, table(spark, data_dir, "pending_lines"))


def apply_corrections(spark, data_dir):
    """The name, sex and year keys whose births in no state a later national file corrects."""
    root, parsed = _published_feeds(spark, data_dir)
    return updates.apply_corrections(spark, root, _lines(spark, data_dir), parsed)


def withdraw_delivery(spark, data_dir):
    """The facts of the published warehouse once California's file is taken back."""
    root, parsed = _published_feeds(spark, data_dir)
    return updates.withdraw_delivery(spark, root, _lines(spark, data_dir), "CA.TXT", parsed).registries


def repair_warehouse(spark, data_dir):
    """The facts of the stored warehouse that can be kept, published with repaired names."""
    repaired = updates.repair_tables(_names(spark, data_dir), _facts(spark, data_dir))
    root = fresh_dir(spark, "warehouse")
    return warehouse.publish(spark, root, repaired.names, repaired.registries, states_dimension(spark), repaired.quarantine).registries


def warehouse_is_populated(spark, data_dir):
    return warehouse.is_populated(_names(spark, data_dir))


def store_name_dimension(spark, data_dir):
    return warehouse.write_names(_names(spark, data_dir), fresh_dir(spark, "names"))


def append_registries(spark, data_dir):
    path = fresh_dir(spark, "registries")
    facts = _facts(spark, data_dir)
    spark.createDataFrame([], facts.schema).write.parquet(path)
    warehouse.append_registries(facts, path)
    warehouse.append_registries(facts, path)
    return spark.read.parquet(path)


def bulk_tsv_round_trip(spark, data_dir):
    return bulk_text.round_trip(_facts(spark, data_dir), fresh_dir(spark, "bulk"), FACTS_DDL)


# --- reports on the stored warehouse -------------------------------------------------------


def name_count_by_state(spark, data_dir):
    return reports.name_count_by_state(_facts(spark, data_dir), _names(spark, data_dir), states_dimension(spark), NAME, SEX)


def name_share_by_state(spark, data_dir):
    return reports.name_share_by_state(_facts(spark, data_dir), _names(spark, data_dir), states_dimension(spark), NAME, SEX)


def name_count_map(spark, data_dir):
    metric = reports.name_count_by_state(_facts(spark, data_dir), _names(spark, data_dir), states_dimension(spark), NAME, SEX)
    return maps.attach_regions(metric, table(spark, data_dir, "map_vertices"), "total")


def name_share_map(spark, data_dir):
    metric = reports.name_share_by_state(_facts(spark, data_dir), _names(spark, data_dir), states_dimension(spark), NAME, SEX)
    return maps.attach_regions(metric, table(spark, data_dir, "map_vertices"), "prop")


def top_state_names(spark, data_dir):
    return reports.top_state_names(_facts(spark, data_dir), _names(spark, data_dir), states_dimension(spark), SEX, K)


def name_trend(spark, data_dir):
    return reports.name_trend(_facts(spark, data_dir), _names(spark, data_dir), NAME, MIN_YEAR)


def filter_name_sex(spark, data_dir):
    return D.filter_name_sex(_facts(spark, data_dir), _names(spark, data_dir), NAME, SEX)


def exclude_states(spark, data_dir):
    return D.exclude_states(_facts(spark, data_dir), ("DC",))


def facts_with_labels(spark, data_dir):
    return D.facts_with_labels(_facts(spark, data_dir), _names(spark, data_dir))


def facts_with_states(spark, data_dir):
    return D.facts_with_states(_facts(spark, data_dir), states_dimension(spark))


def sex_totals_by_state(spark, data_dir):
    return reports.sex_totals_by_state(_facts(spark, data_dir), states_dimension(spark), SEX)


def state_name_totals(spark, data_dir):
    return reports.state_name_totals(_facts(spark, data_dir), _names(spark, data_dir), states_dimension(spark))


def yearly_totals_by_sex(spark, data_dir):
    return reports.yearly_totals_by_sex(_facts(spark, data_dir), _names(spark, data_dir))


def format_count_labels(spark, data_dir):
    counts = reports.name_count_by_state(_facts(spark, data_dir), _names(spark, data_dir), states_dimension(spark), NAME, SEX)
    return reports.format_count_labels(counts, 0)


def name_share_by_state_all(spark, data_dir):
    return reports.name_share_by_state_all(_facts(spark, data_dir), _names(spark, data_dir), states_dimension(spark))


def top_names_each_state(spark, data_dir):
    return reports.top_names_each_state(_facts(spark, data_dir), _names(spark, data_dir), states_dimension(spark), SEX, K)


def name_trends_all(spark, data_dir):
    return reports.name_trends_all(_facts(spark, data_dir), _names(spark, data_dir), MIN_YEAR)


def unattributed_by_year(spark, data_dir):
    return reports.unattributed_by_year(_facts(spark, data_dir))


def map_state_coverage(spark, data_dir):
    return maps.map_state_coverage(table(spark, data_dir, "map_vertices"), states_dimension(spark))


# --- logged report requests ----------------------------------------------------------------


def batch_count_by_state_requests(spark, data_dir):
    return batch.count_by_state_requests(
        table(spark, data_dir, "report_requests"), _facts(spark, data_dir), _names(spark, data_dir), states_dimension(spark)
    )


def batch_trend_requests(spark, data_dir):
    return batch.trend_requests(table(spark, data_dir, "report_requests"), _facts(spark, data_dir), _names(spark, data_dir))


def batch_report_requests(spark, data_dir):
    return batch.report_requests(
        table(spark, data_dir, "report_requests"),
        _facts(spark, data_dir),
        _names(spark, data_dir),
        states_dimension(spark),
        table(spark, data_dir, "map_vertices"),
    )


def name_rank_by_year(spark, data_dir):
    return insights.name_rank_by_year(_facts(spark, data_dir), _names(spark, data_dir))


def state_coverage_by_year(spark, data_dir):
    return insights.state_coverage_by_year(*_valid_feeds(spark, data_dir))


def birth_years_by_name(spark, data_dir):
    return insights.birth_years_by_name(_facts(spark, data_dir), _names(spark, data_dir))


def distinctive_names_by_state(spark, data_dir):
    return insights.distinctive_names_by_state(_facts(spark, data_dir), _names(spark, data_dir), K)


def rising_and_falling_names(spark, data_dir):
    return insights.rising_and_falling_names(_facts(spark, data_dir), _names(spark, data_dir), K)


def name_variants(spark, data_dir):
    """Spellings of a name in the loaded feeds and in the delivery that waits, ``pending_lines``."""
    loaded, waiting = _valid_feeds(spark, data_dir), _valid_feeds(spark, data_dir, "pending_lines")
    feeds = [
        old.select("nm_label", "total", F.lit(False).alias("pending")).unionByName(new.select("nm_label", "total", F.lit(True).alias("pending")))
        for old, new in zip(loaded, waiting)
    ]
    return insights.name_variants(*feeds)


def names_changing_sex(spark, data_dir):
    return insights.names_changing_sex(_facts(spark, data_dir), _names(spark, data_dir))


def state_similarity(spark, data_dir):
    return insights.state_similarity(_facts(spark, data_dir), _names(spark, data_dir))


def preview_next_year(spark, data_dir):
    """What the delivery that waits, ``pending_lines``, would bring to each state and to the country."""
    return insights.preview_delivery(_valid_feeds(spark, data_dir), _valid_feeds(spark, data_dir, "pending_lines"))


def forecast_next_year(spark, data_dir):
    """Forecasts from the national counts in force."""
    lines = _lines(spark, data_dir)
    return insights.forecast_next_year(updates.counts_in_force(FL.parse_national_feed(lines), FL.arrivals(lines)))
