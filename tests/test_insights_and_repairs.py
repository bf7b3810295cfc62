"""Hand-worked rows for name insights, batch map and top-name requests, and odd delivered text. All input is made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from givenstats.functions.expressions import csv_fields
from givenstats.plans import batch, insights, reports
from givenstats.sources.bulk_text import round_trip
from givenstats.sources.feed_lines import classify_feed_lines
from givenstats.states import states_dimension
from givenstats.streaming import FeedIngest

FACTS = "nm_code bigint, sex_code string, yob int, st_abbr string, total bigint"


@pytest.fixture(scope="module")
def facts(spark):
    rows = [(1, "F", 2000, "CA", 5), (2, "F", 2000, "CA", 5), (3, "F", 2000, "CA", 4), (1, "F", 2001, None, 3), (1, "M", 2001, "PR", 8), (3, "F", 2000, "NY", None), (4, "F", 2000, "NY", 7)]
    return spark.createDataFrame(rows, FACTS)


@pytest.fixture(scope="module")
def names(spark):
    return spark.createDataFrame([(1, "Ada"), (2, "Bea"), (3, "Cleo"), (4, None)], "nm_code bigint, nm_label string")


def test_ranks_share_places(facts, names):
    rows = {tuple(r) for r in insights.name_rank_by_year(facts, names).collect()}
    both = {(area, 2000, "F", *r) for area in ("US", "CA") for r in (("Ada", 5, 1), ("Bea", 5, 1), ("Cleo", 4, 3))}
    assert rows == both | {("US", 2001, "F", "Ada", 3, 1), ("US", 2001, "M", "Ada", 8, 1)}


def test_birth_years(facts, names):
    rows = {tuple(r) for r in insights.birth_years_by_name(facts, names).collect()}
    assert rows == {("Ada", "F", 8, 0.5, 2000, 2000, 2001), ("Ada", "M", 8, 0.5, 2001, 2001, 2001), ("Bea", "F", 5, 1.0, 2000, 2000, 2000), ("Cleo", "F", 4, 1.0, 2000, 2000, 2000)}


def test_state_coverage(spark):
    national = spark.createDataFrame([(2000, 8), (2001, 0)], "yob smallint, total int")
    state = spark.createDataFrame([("CA", 2000, 2), ("CA", 2000, 2), ("NY", 1999, 1)], "st_abbr string, yob smallint, total int")
    rows = {(r.st_abbr, r.yob): tuple(r)[2:] for r in insights.state_coverage_by_year(national, state).collect()}
    assert len(rows) == 3 * 51 and rows["CA", 2000] == (4, 8, 0.5) and rows["NY", 1999] == (1, 0, None) and rows["TX", 2000] == (0, 8, 0.0)


def test_distinctive_names(spark, names):
    rows = [(1, "F", 2000, "CA", 3), (2, "F", 2001, "CA", 1), (1, "F", 2000, "NY", 1), (2, "F", 2000, "NY", 3), (2, "F", 2000, "PR", 9), (4, "F", 2000, "NY", 9), (3, "F", 2000, "NY", None)]
    found = insights.distinctive_names_by_state(spark.createDataFrame(rows, FACTS), names).collect()
    assert {tuple(r)[:5] for r in found} == {("CA", "F", 1, "Ada", 3), ("NY", "F", 1, "Bea", 3)}
    assert all(r.ratio == pytest.approx(1.5) and r.score == pytest.approx(0.75 * math.log(1.5)) for r in found)


def test_rising_and_falling_names(spark, names):
    rows = [(1, "F", 2000, "CA", 5), (2, "F", 2000, None, 4), (3, "F", 2001, "CA", 5), (2, "F", 2001, "CA", 9), (1, "F", 2001, "CA", None), (1, "F", 2003, "CA", 7), (1, "M", 2001, "CA", 2)]
    facts = spark.createDataFrame(rows, FACTS)
    up, down = [("up", 1, "Bea", 9, 4, 5), ("up", 2, "Cleo", 5, 0, 5)], [("down", 1, "Ada", 0, 5, -5)]
    assert {tuple(r) for r in insights.rising_and_falling_names(facts, names).collect()} == {(2001, "F", *r) for r in up + down}
    assert {tuple(r) for r in insights.rising_and_falling_names(facts, names, 1).collect()} == {(2001, "F", *r) for r in up[:1] + down}


def test_name_variants(spark):
    schema = "nm_label string, total int, pending boolean"
    national = spark.createDataFrame([("Ren\u00e9e", 5, False), ("Rene\u0301e", 2, True), ("O'Neil", 1, False), ("Ada", 9, False)], schema)
    state = spark.createDataFrame([(" ONEIL", 3, False), ("O'Neil", 4, True), ("Ada", 9, True)], schema)
    rows = {tuple(r) for r in insights.name_variants(national, state).collect()}
    assert rows == {("renee", "Ren\u00e9e", 2, 5, 0, False), ("renee", "Rene\u0301e", 2, 2, 0, True), ("oneil", "O'Neil", 2, 1, 4, True), ("oneil", " ONEIL", 2, 0, 3, False)}


def test_top_names_of_a_state(spark, facts, names):
    rows = reports.top_names_each_state(facts, names, states_dimension(spark), "F", 2).collect()
    assert {tuple(r) for r in rows} == {("CA", 1, "Ada", 5), ("CA", 2, "Bea", 5), ("NY", 1, None, 7), ("NY", 2, "Cleo", None)}


def test_batch_requests_keep_unmatched_regions_and_large_k(spark, facts, names):
    requests = [(1, "count_map", "Ada", "F", None, None), (2, "top_names", None, "F", None, 5000), (3, "top_names", None, "F", None, 2), (4, "count_map", "Ada", "F", None, None)]
    requests = spark.createDataFrame(requests, "request_id bigint, report string, nm_label string, sex_code string, min_year smallint, k int")
    outline = spark.createDataFrame([("california", 1), ("puerto rico", 2), ("california", 3)], "region string, vertex_order int")
    rows = batch.report_requests(requests, facts, names, states_dimension(spark), outline).collect()
    for request in (1, 4):
        assert {(r.state, r.total) for r in rows if r.request_id == request} == {("california", 5), ("puerto rico", None)}
    tops = sorted((r.pos, r.st_abbr, r.nm_label) for r in rows if r.request_id == 2)
    assert tops == [(1, "CA", "Ada"), (2, "CA", "Bea"), (3, "CA", "Cleo"), (4, "NY", None), (5, "NY", "Cleo")]
    assert sorted(r.pos for r in rows if r.request_id == 3) == [1, 2]


def test_quotes_inside_unquoted_fields(spark):
    lines = {'CA,F,2000,Jo"e,5': ["CA", "F", "2000", 'Jo"e', "5"], '"Ada, Jr",F,5': ["Ada, Jr", "F", "5"], '"a""b",,': ['a"b', "", ""], 'Ada,F,5,no"te': ["Ada", "F", "5", 'no"te']}
    frame = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r[0]: r[1] for r in frame.select("line", csv_fields("line")).collect()} == lines


def test_national_lines_need_a_year_in_the_member_name(spark):
    lines = spark.createDataFrame([("yob.txt", 1, "Ada,F,5"), ("yob2000.txt", 1, "Ada,F,5")], "member string, line_no bigint, line string")
    lines = lines.withColumns({"archive": F.lit(None).cast("string"), "received_at": F.lit("2020-01-01").cast("timestamp_ntz")})
    assert {r.member: r.reason for r in classify_feed_lines(lines).collect()} == {"yob.txt": "year", "yob2000.txt": None}


def test_bulk_text_keeps_spaces_quotes_and_empty_texts(spark, tmp_path):
    rows = [(1, " F", 2000, "CA ", 1), (2, "", 2000, "", None), (3, 'a"\\', 2000, "\\", 2), (4, "F ", 2000, None, 3)]
    assert sorted(map(tuple, round_trip(spark.createDataFrame(rows, FACTS), f"{tmp_path}/x", FACTS).collect())) == rows


def test_ingest_of_documents_only_and_of_a_line_delivered_twice(spark, tmp_path):
    batch_of = lambda rows: spark.createDataFrame(rows, "member string, line_no bigint, line string, archive string, at string").select("member", "line_no", "line", "archive", F.col("at").cast("timestamp_ntz").alias("received_at"))
    ingest = FeedIngest(f"{tmp_path}/feed")
    ingest.process_batch(batch_of([("readme.pdf", 1, "%PDF", None, "2020-01-01")]), 0)
    ingest.process_batch(batch_of([("yob2000.txt", 1, "Ada,F,5", None, f"2020-01-0{d}") for d in (1, 2)]), 1)
    assert [(r.yob, r.total) for r in ingest.publish(spark).registries.collect()] == [(2000, 5)]
