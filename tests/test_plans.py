"""Plan checks: filters reach the scan, reports stay in the JVM, no Cartesian products."""

from givenstats.plans import jobs


def plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_filters_reach_the_parquet_scan(spark, small_dir):
    text = plan(jobs.name_count_by_state(spark, small_dir))
    assert "EqualTo(sex_code,F)" in text and "In(st_abbr," in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_reports_run_without_python(spark, small_dir):
    for job in (jobs.name_share_by_state, jobs.top_state_names, jobs.name_trend, jobs.reconcile_residuals, jobs.validate_warehouse):
        text = plan(job(spark, small_dir))
        assert "Python" not in text and "ArrowEval" not in text, job.__name__


def test_share_scans_the_fact_table_once(spark, small_dir):
    text = plan(jobs.name_share_by_state(spark, small_dir))
    assert text.count("registry_facts.parquet") == 1


def test_top_names_per_state_limits_before_the_shuffle(spark, small_dir):
    text = plan(jobs.top_names_each_state(spark, small_dir))
    assert "WindowGroupLimit" in text


def test_shares_of_all_names_and_the_rules_scan_the_fact_table_once(spark, small_dir):
    for job in (jobs.name_share_by_state_all, jobs.validate_warehouse):
        assert plan(job(spark, small_dir)).count("registry_facts.parquet") == 1, job.__name__


def test_a_skipped_refresh_writes_nothing(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "fresh_dir", lambda spark, purpose: f"{tmp_path}/{purpose}")
    rows = {r.table_name: r.row_count for r in jobs.refresh_skip(spark, small_dir).collect()}
    assert rows["states"] == 51 and rows["names"] > 0 and not list(tmp_path.iterdir())
