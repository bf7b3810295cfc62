"""Edge cases of the feed parser and the build, each applied to the golden delivery."""

from fixture import GOLDEN_FILES, feed_lines, with_changes
from givenstats.plans import reports
from givenstats.plans.build import build_star_schema
from givenstats.sources.feed_lines import classify_feed_lines, quarantined


def residuals(schema):
    named = schema.registries.join(schema.names, "nm_code")
    return sorted(
        (r.nm_label, r.sex_code, r.yob, r.total) for r in named.where("st_abbr IS NULL").collect()
    )


def test_repeated_national_line_repeats_its_residual(spark):
    files = with_changes(GOLDEN_FILES, yob2000__txt=["Ada,F,40", "Ada,F,40", "Ada,M,5", "Bea,F,35", "Cy,M,8"])
    got = [r for r in residuals(build_star_schema(feed_lines(spark, files))) if r[:3] == ("Ada", "F", 2000)]
    assert got == [("Ada", "F", 2000, 9), ("Ada", "F", 2000, 9)]


def test_repeated_state_line_is_stored_twice(spark):
    ca = ["CA,F,2000,Ada,20", "CA,F,2000,Ada,20", "CA,F,2000,Bea,24", "CA,M,2000,Cy,10", "CA,F,2001,Ada,10"]
    schema = build_star_schema(feed_lines(spark, with_changes(GOLDEN_FILES, CA__TXT=ca)))
    assert schema.registries.where("st_abbr = 'CA' AND yob = 2000 AND total = 20").count() == 2
    assert not [r for r in residuals(schema) if r[:3] == ("Ada", "F", 2000)]


def test_empty_state_is_null_and_counts(spark):
    files = with_changes(GOLDEN_FILES, XX__TXT=[",F,2000,Ada,1"])
    schema = build_star_schema(feed_lines(spark, files))
    # the stored line with no state (1) and the residual, which the line reduces from 9 to 8
    assert [r for r in residuals(schema) if r[:3] == ("Ada", "F", 2000)] == [("Ada", "F", 2000, 1), ("Ada", "F", 2000, 8)]


def test_odd_names_are_ordinary_strings_in_byte_order(spark):
    files = with_changes(
        GOLDEN_FILES, yob1998__txt=["NULL,F,5", "O'Neil,M,6", "ada,F,7", "Zoe,F,8", "Dean,M,9", "DeAnn,F,10"]
    )
    names = [r.nm_label for r in build_star_schema(feed_lines(spark, files)).names.orderBy("nm_code").collect()]
    assert names.index("DeAnn") < names.index("Dean") < names.index("Zoe") < names.index("ada")
    assert "NULL" in names and "O'Neil" in names


def test_extra_fields_and_blank_lines_are_ignored(spark):
    files = with_changes(GOLDEN_FILES, yob2001__txt=["Ada,F,30,extra", "", "Nan,F,5"])
    schema = build_star_schema(feed_lines(spark, files))
    assert schema.registries.count() == 16
    assert schema.quarantine.count() == 0


def test_short_rows_and_bad_counts_are_quarantined(spark):
    files = with_changes(GOLDEN_FILES, yob2001__txt=["Ada,F", "Nan,F,five"], TX__TXT=["TX,F,2000,Bea", "tx,F,2001,Dee,9"])
    got = sorted((r.member, r.reason) for r in quarantined(classify_feed_lines(feed_lines(spark, files))).collect())
    assert got == [("TX.TXT", "fields"), ("TX.TXT", "state"), ("yob2001.txt", "count"), ("yob2001.txt", "fields")]


def test_quoted_fields_are_unquoted(spark):
    files = {"yob2000.txt": ['"Ada, Jr",F,3', '"Bo""b",M,4']}
    got = sorted(
        r.nm_label for r in classify_feed_lines(feed_lines(spark, files)).where("reason IS NULL").collect()
    )
    assert got == ["Ada, Jr", 'Bo"b']


def test_year_comes_from_the_last_four_digits(spark):
    files = {"yob2000_v2017.txt": ["Ada,F,3"], "yob2000": ["Bea,F,4"]}
    got = {r.member: r.yob for r in classify_feed_lines(feed_lines(spark, files)).collect()}
    assert got == {"yob2000_v2017.txt": 2017, "yob2000": None}


def test_sums_above_32_bits_are_null_in_narrow_reports(spark):
    facts = spark.createDataFrame(
        [(1, "F", 2000, "CA", 2147483647), (1, "F", 2001, "CA", 5)],
        "nm_code bigint, sex_code string, yob int, st_abbr string, total bigint",
    )
    names = spark.createDataFrame([(1, "Ada")], "nm_code bigint, nm_label string")
    from givenstats.states import states_dimension

    states = states_dimension(spark)
    assert reports.name_count_by_state(facts, names, states, "Ada", "F").first().total is None
    assert reports.top_state_names(facts, names, states, "F", 1).first().total == 2147483652
