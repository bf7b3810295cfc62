"""Properties: dense codes, the residual law, shares and independence from partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fixture import GOLDEN_FILES, feed_lines
from givenstats.operators.dimensions import dense_codes
from givenstats.operators.reconcile import reconcile_residuals
from givenstats.plans import reports
from givenstats.plans.build import build_star_schema, star_schema


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="aAbBzZ é'", min_size=1, max_size=6), min_size=1, max_size=40), st.integers(1, 7))
def test_dense_codes_follow_byte_order(spark, labels, parts):
    df = spark.createDataFrame([(x,) for x in labels], "nm_label string").repartition(parts)
    got = [(r.nm_code, r.nm_label) for r in dense_codes(df, "nm_label", "nm_code").orderBy("nm_code").collect()]
    expected = sorted(set(labels), key=lambda s: s.encode("utf-8"))
    assert got == list(enumerate(expected, start=1))


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["Ada", "Bea"]), st.sampled_from(["F", "M"]), st.integers(2000, 2002), st.integers(0, 30)), max_size=12, unique_by=lambda t: t[:3]),
    st.lists(st.tuples(st.sampled_from(["CA", "NY", None]), st.sampled_from(["Ada", "Bea"]), st.sampled_from(["F", "M"]), st.integers(2000, 2002), st.integers(0, 30)), max_size=20),
)
def test_fact_total_per_key_is_the_larger_count(spark, national, state):
    nat = spark.createDataFrame(national, "nm_label string, sex_code string, yob int, total int")
    sta = spark.createDataFrame(state, "st_abbr string, nm_label string, sex_code string, yob int, total int")
    if not national and not state:
        return
    schema = star_schema(nat, sta)
    got = {
        (r.nm_label, r.sex_code, r.yob): r.t
        for r in schema.registries.join(schema.names, "nm_code")
        .groupBy("nm_label", "sex_code", "yob")
        .agg(F.sum("total").alias("t"))
        .collect()
    }
    keys = {k[:3] for k in national} | {(s[1], s[2], s[3]) for s in state}
    for key in keys:
        n = sum(t[3] for t in national if t[:3] == key)
        s = sum(x[4] for x in state if (x[1], x[2], x[3]) == key)
        has_rows = any((x[1], x[2], x[3]) == key for x in state) or n > s
        if has_rows:
            assert got[key] == max(n, s)
    assert reconcile_residuals(nat, sta).where("total <= 0").count() == 0


def test_shares_of_a_state_sum_to_one(spark):
    schema = build_star_schema(feed_lines(spark))
    shares = reports.name_share_by_state_all(schema.registries, schema.names, schema.states)
    for row in shares.groupBy("state", "sex_code").agg(F.sum("prop").alias("p")).collect():
        assert abs(row.p - 1.0) < 1e-12


def test_results_do_not_depend_on_partitioning(spark):
    lines = feed_lines(spark, GOLDEN_FILES)
    base = sorted(build_star_schema(lines).registries.collect(), key=str)
    for parts in (1, 3, 11):
        assert sorted(build_star_schema(lines.repartition(parts)).registries.collect(), key=str) == base
