"""Each planted violation is reported by its rule, once; a row with no state is valid."""

import pytest

from fixture import feed_lines
from givenstats.operators import constraints as C
from givenstats.plans.build import build_star_schema

FACTS = "nm_code bigint, sex_code string, yob int, st_abbr string, total bigint"
NAMES = "nm_code bigint, nm_label string"


@pytest.fixture(scope="module")
def built(spark):
    schema = build_star_schema(feed_lines(spark))
    facts = schema.registries.selectExpr(
        "CAST(nm_code AS BIGINT) nm_code", "sex_code", "CAST(yob AS INT) yob", "st_abbr", "CAST(total AS BIGINT) total"
    )
    names = schema.names.selectExpr("CAST(nm_code AS BIGINT) nm_code", "nm_label")
    return facts, names


def test_built_tables_pass(built):
    facts, names = built
    assert all(r.passed for r in C.validate_warehouse(names, facts).collect())


def test_planted_violations(spark, built):
    facts, names = built
    bad_facts = facts.unionByName(
        spark.createDataFrame(
            [
                (999, "F", 2000, "CA", 5),
                (1, "F", 2000, "PR", 5),
                (1, "X", 2000, "CA", 5),
                (1, "F", 2000, "CA", None),
                (1, "F", 40000, "CA", 5),
                (1, "F", 2000, None, 5),
            ],
            FACTS,
        )
    )
    bad_names = names.unionByName(
        spark.createDataFrame([(1, "Zed"), (900, "Bea"), (901, "A" * 21)], NAMES)
    )
    assert [r.nm_code for r in C.check_name_fk(bad_facts, bad_names).collect()] == [999]
    assert [r.st_abbr for r in C.check_state_fk(bad_facts).collect()] == ["PR"]
    assert [r.sex_code for r in C.check_sex_domain(bad_facts).collect()] == ["X"]
    assert sorted((r.column_name, r.bad_value) for r in C.check_unique(bad_names).collect()) == [
        ("nm_code", "1"),
        ("nm_label", "Bea"),
    ]
    assert [(r.table_name, r.column_name, r.nulls) for r in C.check_not_null(bad_names, bad_facts).collect()] == [
        ("registries", "total", 1)
    ]
    assert sorted((r.column_name, r.bad_value) for r in C.check_type_bounds(bad_names, bad_facts).collect()) == [
        ("nm_label", "A" * 21),
        ("yob", "40000"),
    ]
    outcome = {r.rule: (r.violations, r.passed) for r in C.validate_warehouse(bad_names, bad_facts).collect()}
    assert outcome == {
        "name_fk": (1, False),
        "state_fk": (1, False),
        "sex_domain": (1, False),
        "unique": (4, False),
        "not_null": (1, False),
        "type_bounds": (2, False),
    }
    with pytest.raises(C.ValidationError):
        C.assert_valid(bad_names, bad_facts)
