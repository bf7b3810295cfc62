"""Stored tables: publish, refresh modes, failed reloads and bulk text."""

import pytest

from fixture import GOLDEN_FILES, feed_lines, with_changes
from givenstats.operators.constraints import ValidationError
from givenstats.plans.build import StarSchema, build_star_schema
from givenstats.scratch import fresh_dir
from givenstats.sources import bulk_text, warehouse


def summary(published):
    return {r.table_name: (r.row_count, r.total_sum) for r in warehouse.table_summary(published).collect()}


def test_refresh_modes(spark):
    root = fresh_dir(spark, "test-warehouse")
    lines = feed_lines(spark)
    first = warehouse.refresh(spark, root, lambda: build_star_schema(lines), mode="skip")
    assert summary(first) == {"names": (5, None), "states": (51, None), "registries": (16, 146)}

    called = []
    skipped = warehouse.refresh(spark, root, lambda: called.append(1), mode="skip")
    assert not called and skipped.version == first.version

    with_abe = feed_lines(spark, with_changes(GOLDEN_FILES, yob1998__txt=["Abe,M,6"]))
    replaced = warehouse.refresh(spark, root, lambda: build_star_schema(with_abe), mode="replace")
    codes = {r.nm_label: r.nm_code for r in replaced.names.collect()}
    assert codes["Abe"] == 1 and codes["Ada"] == 2
    ada = replaced.registries.where("nm_code = 2").selectExpr("sum(total) t").first().t
    assert ada == sum(r.total for r in first.registries.where("nm_code = 1").collect())

    again = warehouse.refresh(spark, root, lambda: build_star_schema(with_abe), mode="replace")
    assert sorted(again.registries.collect(), key=str) == sorted(replaced.registries.collect(), key=str)


def test_invalid_reload_leaves_tables_unchanged(spark):
    root = fresh_dir(spark, "test-warehouse")
    lines = feed_lines(spark)
    good = warehouse.refresh(spark, root, lambda: build_star_schema(lines), mode="replace")

    def broken():
        schema = build_star_schema(lines)
        bad = schema.registries.selectExpr("nm_code", "'X' AS sex_code", "yob", "st_abbr", "total")
        return StarSchema(schema.names, bad, schema.states)

    with pytest.raises(ValidationError):
        warehouse.refresh(spark, root, broken, mode="replace")
    current = warehouse.read_tables(spark, root)
    assert current.version == good.version
    assert sorted(current.registries.collect(), key=str) == sorted(good.registries.collect(), key=str)


def test_populated_flag(spark):
    empty = spark.createDataFrame([], "nm_code bigint, nm_label string")
    assert warehouse.is_populated(empty).first().populated is False
    one = spark.createDataFrame([(1, None)], "nm_code bigint, nm_label string")
    assert warehouse.is_populated(one).first().populated is True


def test_bulk_text_keeps_nulls_and_repeats(spark):
    ddl = "nm_code bigint, sex_code string, yob int, st_abbr string, total bigint"
    rows = [(1, "F", 2000, "CA", 5), (1, "F", 2000, "CA", 5), (2, "M", 1999, None, 7), (3, "F", 2001, "NY", None), (4, "F", 2002, None, None)]
    df = spark.createDataFrame(rows, ddl)
    back = bulk_text.round_trip(df, fresh_dir(spark, "test-bulk"), ddl)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_append_never_replaces(spark):
    ddl = "nm_code bigint, sex_code string, yob int, st_abbr string, total bigint"
    df = spark.createDataFrame([(1, "F", 2000, "CA", 5), (2, "M", 1999, None, 7)], ddl)
    path = fresh_dir(spark, "test-append")
    warehouse.append_registries(df, path)
    warehouse.append_registries(df, path)
    assert sorted(spark.read.parquet(path).collect(), key=str) == sorted(df.collect() * 2, key=str)
