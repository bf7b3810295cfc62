"""Golden results of the build and the reports on the hand-sized delivery."""

from fractions import Fraction

import pytest

from fixture import feed_lines, vertices
from givenstats.plans import maps, reports
from givenstats.plans.build import build_star_schema


@pytest.fixture(scope="module")
def schema(spark):
    return build_star_schema(feed_lines(spark))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_names_are_coded_in_byte_order(schema):
    assert rows(schema.names, "nm_code", "nm_label") == [(1, "Ada"), (2, "Bea"), (3, "Cy"), (4, "Dee"), (5, "Nan")]


def test_registries_hold_state_rows_and_residuals(schema):
    facts = schema.registries.collect()
    assert len(facts) == 16
    assert sum(r.total for r in facts) == 146
    state_rows = [r for r in facts if r.st_abbr is not None]
    residuals = sorted((r.nm_code, r.sex_code, r.yob, r.total) for r in facts if r.st_abbr is None)
    assert len(state_rows) == 11 and sum(r.total for r in state_rows) == 110
    assert residuals == [(1, "F", 1999, 12), (1, "F", 2000, 9), (1, "F", 2001, 5), (1, "M", 2000, 5), (5, "F", 2001, 5)]


def test_schema_types(schema):
    assert schema.registries.schema.simpleString() == (
        "struct<nm_code:int,sex_code:string,yob:smallint,st_abbr:string,total:int>"
    )


def test_count_by_state(schema):
    got = reports.name_count_by_state(schema.registries, schema.names, schema.states, "Ada", "F")
    assert rows(got, "state", "total") == [("alaska", 6), ("california", 30), ("hawaii", 7), ("new york", 8)]


def test_share_by_state(schema):
    got = reports.name_share_by_state(schema.registries, schema.names, schema.states, "Ada", "F")
    expected = {"alaska": Fraction(6, 12), "california": Fraction(30, 54), "hawaii": 1, "new york": 1}
    assert {r.state: r.prop for r in got.collect()} == pytest.approx({k: float(v) for k, v in expected.items()})


def test_count_map(spark, schema):
    metric = reports.name_count_by_state(schema.registries, schema.names, schema.states, "Ada", "F")
    got = maps.attach_regions(metric, vertices(spark), "total").collect()
    assert len(got) == 12
    by_state = {r.state: (r.total, r.fill) for r in got}
    assert by_state == {
        "california": (30, 1.0),
        "new york": (8, 0.0),
        "texas": (None, None),
        "district of columbia": (None, None),
    }


def test_share_map(spark, schema):
    metric = reports.name_share_by_state(schema.registries, schema.names, schema.states, "Ada", "F")
    got = {r.state: (r.prop, r.fill) for r in maps.attach_regions(metric, vertices(spark), "prop").collect()}
    assert got["california"] == pytest.approx((30 / 54, 0.0))
    assert got["new york"] == (1.0, 1.0)
    assert got["texas"] == (None, None)


def test_top_names_limit_is_global(schema):
    got = reports.top_state_names(schema.registries, schema.names, schema.states, "F", 10)
    expected = [
        (1, "AK", "Ada", 6), (2, "AK", "Bea", 6), (3, "CA", "Ada", 30), (4, "CA", "Bea", 24), (5, "DC", "Ada", 5),
        (6, "HI", "Ada", 7), (7, "NY", "Ada", 8), (8, "TX", "Dee", 9), (9, "TX", "Bea", 5),
    ]
    assert rows(got, "pos", "st_abbr", "nm_label", "total") == expected
    first3 = reports.top_state_names(schema.registries, schema.names, schema.states, "F", 3)
    assert rows(first3, "pos", "st_abbr", "nm_label", "total") == expected[:3]


def test_trend_counts_residuals(schema):
    got = reports.name_trend(schema.registries, schema.names, "Ada")
    assert rows(got, "yob", "sex", "total") == [(1999, "F", 12), (2000, "F", 40), (2000, "M", 5), (2001, "F", 30)]
    cy = reports.name_trend(schema.registries, schema.names, "Cy")
    assert rows(cy, "yob", "sex", "total") == [(2000, "M", 10)]


def test_unknown_or_miscased_name_gives_no_rows(spark, schema):
    for name in ("ada", "Nan"):
        assert reports.name_count_by_state(schema.registries, schema.names, schema.states, name, "F").count() == 0
    metric = reports.name_count_by_state(schema.registries, schema.names, schema.states, "ada", "F")
    got = maps.attach_regions(metric, vertices(spark), "total").collect()
    assert len(got) == 12 and all(r.total is None and r.fill is None for r in got)


def test_labels_use_dot_for_thousands(spark):
    df = spark.createDataFrame([("a", 1234567), ("b", 950), ("c", 1000), ("d", None)], "state string, total int")
    got = {r.state: r.label for r in reports.format_count_labels(df).collect()}
    assert got == {"a": "1.234.567", "b": "950", "c": "1.000", "d": None}
