"""Changes to a published warehouse, against rows worked out by hand. All names and counts are made up for the tests."""

import datetime as dt

from fixture import GOLDEN_FILES, LINES_DDL, feed_lines, with_changes
from givenstats.operators.constraints import validate_warehouse
from givenstats.plans import jobs, updates
from givenstats.plans.build import build_star_schema
from givenstats.scratch import fresh_dir
from givenstats.sources import feed_lines as FL
from givenstats.sources import warehouse

# Codes after the first load: Ada 1, Bea 2, Cy 3, Dee 4, Nan 5.
NEXT_YEAR = {
    "yob2002.txt": ["Ada,F,9", "Abe,M,7", "Abe,M,7", "Zoë,F,3", "Bad,Q,1"],
    "CA_2002.TXT": ["CA,F,2002,Ada,4", ",F,2002,Ada,1", "CA,M,2002,Al,5"],
}


def published(spark, lines):
    root = fresh_dir(spark, "test-warehouse")
    warehouse.refresh(spark, root, lambda: build_star_schema(lines))
    return root


def facts(frame):
    return sorted(map(tuple, frame.select("nm_code", "sex_code", "yob", "st_abbr", "total").collect()), key=str)


def stored(spark, root):
    tables = warehouse.read_tables(spark, root)
    return tables.version, sorted(map(tuple, tables.names.select("nm_code", "nm_label").collect())), facts(tables.registries)


def test_first_use_creates_typed_tables_once(spark):
    root = fresh_dir(spark, "test-warehouse")
    created = warehouse.ensure_tables(spark, root)
    rows = [tuple(r) for r in warehouse.table_columns(created).sort("table_name", "position").collect()]
    assert rows == [
        ("names", 1, "nm_code", "int", 0),
        ("names", 2, "nm_label", "string", 0),
        ("registries", 1, "nm_code", "int", 0),
        ("registries", 2, "sex_code", "string", 0),
        ("registries", 3, "yob", "smallint", 0),
        ("registries", 4, "st_abbr", "string", 0),
        ("registries", 5, "total", "int", 0),
        ("states", 1, "st_abbr", "string", 51),
        ("states", 2, "st_name", "string", 51),
    ]
    assert warehouse.ensure_tables(spark, root).version == created.version
    warehouse.refresh(spark, root, lambda: build_star_schema(feed_lines(spark)), mode="skip")
    filled = stored(spark, root)
    assert len(filled[2]) == 16
    warehouse.ensure_tables(spark, root)
    assert stored(spark, root) == filled


def test_next_year_keeps_codes_and_counts_once(spark):
    root = published(spark, feed_lines(spark))
    version, names, before = stored(spark, root)
    delivery = feed_lines(spark, NEXT_YEAR)
    added = [
        (1, "F", 2002, "CA", 4),
        (1, "F", 2002, None, 1),
        (1, "F", 2002, None, 4),
        (6, "M", 2002, None, 7),
        (6, "M", 2002, None, 7),
        (7, "M", 2002, "CA", 5),
        (8, "F", 2002, None, 3),
    ]
    assert facts(updates.load_delivery(spark, root, delivery)) == sorted(added, key=str)
    after = (version, names + [(6, "Abe"), (7, "Al"), (8, "Zoë")], sorted(before + added, key=str))
    assert stored(spark, root) == after
    assert facts(updates.load_delivery(spark, root, delivery)) == []
    assert stored(spark, root) == after
    # One file more is one more load; the files known already stay out of it.
    more = feed_lines(spark, NEXT_YEAR | {"NY_2002.TXT": ["NY,F,2002,Zoë,2"]})
    assert facts(updates.load_delivery(spark, root, more)) == [(8, "F", 2002, "NY", 2)]
    assert facts(updates.load_delivery(spark, root, spark.createDataFrame([], LINES_DDL))) == []


def test_an_interrupted_load_leaves_nothing(spark, monkeypatch):
    root = published(spark, feed_lines(spark))
    before = stored(spark, root)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "_commit", stop)
        try:
            updates.load_delivery(spark, root, feed_lines(spark, NEXT_YEAR))
        except RuntimeError:
            pass
    assert stored(spark, root) == before
    assert len(facts(updates.load_delivery(spark, root, feed_lines(spark, NEXT_YEAR)))) == 7


def with_arrivals(spark, files, days):
    """Lines of files that arrive on given days; the others arrive on day 1."""
    rows = [(m, i, line, "a.zip", dt.datetime(2017, 1, days.get(m, 1))) for m, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, LINES_DDL)


def test_the_last_national_count_is_in_force(spark):
    files = with_changes(
        GOLDEN_FILES,
        yob2000_r2__txt=["Ada,F,33", "Cy,M,2", "New,F,4"],
        yob2000_r3__txt=["Ada,F,35", "Ada,F,35", "Bea,F,40"],
        NV__TXT=[",F,2000,Ada,1"],
    )
    # The year is taken from the last four digits of a name that another character follows.
    lines = with_arrivals(spark, files, {"yob2000_r2.txt": 2, "yob2000_r3.txt": 2})
    root = published(spark, lines)
    version, names, before = stored(spark, root)
    # State sums in 2000: Ada F 32, Bea F 35, Cy M 10.
    corrected = {tuple(r) for r in updates.apply_corrections(spark, root, lines).collect()}
    assert corrected == {
        ("Ada", "F", 2000, "yob2000_r3.txt", 8 + 1 + 3 + 3, 6),
        ("Bea", "F", 2000, "yob2000_r3.txt", 5, 5),
        ("Cy", "M", 2000, "yob2000_r2.txt", 0, 0),
    }
    after = stored(spark, root)
    assert after[0] != version and after[1] == names
    gone = [(1, "F", 2000, None, 8), (1, "F", 2000, None, 1)]
    left = list(before)
    for row in gone:
        left.remove(row)
    assert (1, "F", 2000, None, 1) in left  # the state line without a state
    assert after[2] == left
    assert {tuple(r) for r in updates.apply_corrections(spark, root, lines).collect()} == corrected
    assert stored(spark, root) == after


def test_on_equal_arrival_the_greater_file_name_counts(spark):
    lines = with_arrivals(spark, {"yob2000.txt": ["Ada,F,9"], "yob2000_b.txt": ["Ada,F,4"], "yob2000_a.txt": ["Ada,F,5"]}, {"yob2000_a.txt": 3, "yob2000_b.txt": 3})
    assert [tuple(r) for r in updates.apply_corrections(spark, published(spark, lines), lines).collect()] == [("Ada", "F", 2000, "yob2000_b.txt", 18, 4)]


def test_a_withdrawn_file_leaves_births_without_a_state(spark):
    lines = feed_lines(spark)
    root = published(spark, lines)
    version, names, before = stored(spark, root)
    assert updates.withdraw_delivery(spark, root, lines, "WY.TXT").version == version
    updates.withdraw_delivery(spark, root, lines, "TX.TXT")
    after = stored(spark, root)
    # Texas named Bea five times in 2000 and Dee nine times in 2001; nationally only Bea is counted.
    gone = [(2, "F", 2000, "TX", 5), (4, "F", 2001, "TX", 9)]
    assert after[1] == names
    assert after[2] == sorted([r for r in before if r not in gone] + [(2, "F", 2000, None, 5)], key=str)
    updates.withdraw_delivery(spark, root, lines, "TX.TXT")
    assert stored(spark, root) == after


def test_repair_keeps_what_satisfies_every_rule(spark):
    names = [(7, "Bea"), (3, "Ada"), (9, "Ada"), (4, "Cy"), (4, "Dee"), (5, "Eve"), (5, None), (5, "Eve"), (6, "x" * 21), (8, "y" * 20 + "  "), (10, None)]
    rows = [
        (7, "F", 2000, "CA", 5),
        (7, "F", 2000, "CA", 5),
        (9, "M", -32768, None, -2147483648),
        (3, "F", 32767, "DC", 2147483647),
        (5, "F", 2000, None, 1),
        (8, "F", 2000, None, 1),
    ]
    bad = [
        ("name", (4, "F", 2000, "CA", 1)),
        ("name", (6, "f", 2000, "CA", 1)),
        ("name", (10, "F", 2000, "CA", 1)),
        ("name", (99, "F", 2000, "CA", 1)),
        ("sex", (7, "f", 40000, "CA", 1)),
        ("year", (7, "F", 40000, "ca", 1)),
        ("state", (7, "F", 2000, "ca", None)),
        ("total", (7, "F", 2000, "CA", None)),
        ("total", (7, "F", 2000, None, 2147483648)),
    ]
    facts_frame = spark.createDataFrame(rows + [r for _, r in bad], "nm_code bigint, sex_code string, yob int, st_abbr string, total bigint")
    repaired = updates.repair_tables(spark.createDataFrame(names, "nm_code bigint, nm_label string"), facts_frame)
    assert sorted(map(tuple, repaired.names.collect())) == [(1, "Ada"), (2, "Bea"), (3, "Eve"), (4, "y" * 20 + "  ")]
    new = {7: 2, 9: 1, 3: 1, 5: 3, 8: 4}
    assert facts(repaired.registries) == sorted([(new[r[0]], *r[1:]) for r in rows], key=str)
    assert sorted(((r.reason, tuple(r)[:5]) for r in repaired.quarantine.collect()), key=str) == sorted(bad, key=str)
    assert all(r.passed for r in validate_warehouse(repaired.names, repaired.registries).collect())
    again = updates.repair_tables(repaired.names, repaired.registries)
    assert facts(again.registries) == facts(repaired.registries) and again.quarantine.isEmpty()


def test_a_withdrawal_reads_the_lines_parsed_for_the_build(spark, tmp_path, monkeypatch):
    feed_lines(spark, with_changes(GOLDEN_FILES, NV__TXT=["NV,F,2000,Bea,1", "NV,Q,2000,Bea,1"])).write.parquet(f"{tmp_path}/feed_lines.parquet")
    count, parsed = FL.task_count, []
    monkeypatch.setattr(FL, "task_count", lambda n_lines: parsed.append(n_lines) or count(n_lines))
    left = facts(jobs.withdraw_delivery(spark, str(tmp_path)))
    assert len(parsed) == 1
    # Without California's file, 2000 has Ada 40 - 11, Bea 35 - 12 and Cy 8 girls and boys in no state, and 2001 has Ada 30 - 15.
    assert [r for r in left if r[3] is None and r[2] > 1999] == [(1, "F", 2000, None, 29), (1, "F", 2001, None, 15), (1, "M", 2000, None, 5), (2, "F", 2000, None, 23), (3, "M", 2000, None, 8), (5, "F", 2001, None, 5)]
    assert not [r for r in left if r[3] == "CA"]
