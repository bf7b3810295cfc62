"""Work is dealt out by the number of lines, not left to a few tasks."""

import zipfile

from pyspark.sql import functions as F

from givenstats.operators import reconcile as R
from givenstats.operators.reconcile import KEY
from givenstats.plans import jobs
from givenstats.sources import feed_lines as FL
from givenstats.sources.archives import read_delivery_lines
from givenstats.streaming import residuals


def made_up_lines(spark, n):
    """State lines made up for these tests."""
    return spark.range(1, n + 1).selectExpr(
        "'OH.TXT' AS member", "id AS line_no", "concat('OH,F,2001,Ada,', id) AS line", "'s.zip' AS archive", "timestamp_ntz'2017-03-03 10:00:00' AS received_at"
    ).localCheckpoint()


def test_members_of_one_archive_are_read_by_a_task_each(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "feed.zip", "w") as archive:
        for k in range(6):
            archive.writestr(f"yob200{k}.txt", f"Ada,F,{k + 5}\nBo,M,7\n")
    lines = read_delivery_lines(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    assert len(lines) == 12 and len({r.task for r in lines}) == 6


def test_more_lines_are_parsed_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(FL, "LINES_PER_TASK", 100)
    parsed = FL.classify_feed_lines(made_up_lines(spark, 1000)).withColumn("task", F.spark_partition_id()).collect()
    assert len(parsed) == 1000 and len({r.task for r in parsed}) == 11


def test_a_long_feed_is_dealt_out_without_holding_it_in_memory(spark):
    assert [FL.parsing_tasks(n) for n in (0, 1_000_000, 50_000_000, 500_000_000, 2_000_000_000)] == [1, 11, 200, 200, 401]
    parsed = FL.classify_feed_lines(made_up_lines(spark, 10), n_lines=50_000_000)
    assert parsed.rdd.getNumPartitions() <= int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def test_copies_of_a_line_are_found_by_one_sort_and_no_hash_table(spark):
    lines = made_up_lines(spark, 10)
    parsed = FL.classify_feed_lines(lines.unionByName(lines))
    explained = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(parsed._jdf.queryExecution(), "simple")
    assert "HashAggregate" not in explained and explained.count("Sort [feed") == 1
    assert sorted(r.line_no for r in parsed.collect()) == list(range(1, 11))


def test_parsed_lines_are_stored_in_short_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(FL, "LINES_PER_TASK", 100)
    monkeypatch.setattr(FL, "UNBUFFERED_TASKS", 2)
    stored = FL.stage_classified(FL.classify_feed_lines(made_up_lines(spark, 1000)), str(tmp_path / "lines"))
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 100


def test_a_first_arrival_is_dealt_out_by_key_once(spark):
    parsed = FL.classify_feed_lines(made_up_lines(spark, 10)).localCheckpoint()
    after = residuals.followed(None, residuals.arrival_sums(parsed.repartition(3, *KEY)))
    explained = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(after._jdf.queryExecution(), "simple")
    assert explained.count("Exchange") == 1
    assert [(r.state_sum, r.new_residual) for r in after.collect()] == [(55, 0)]


def test_stored_and_fresh_facts_are_summed_once_in_tasks_of_bounded_size(spark, small_dir, monkeypatch):
    monkeypatch.setattr(R, "FACTS_PER_TASK", 1000)
    changed = jobs.refresh_diff(spark, small_dir)
    n_facts = sum(spark.read.parquet(f"{small_dir}/{table}.parquet").count() for table in ("registry_facts", "feed_lines"))
    assert changed.rdd.getNumPartitions() == n_facts // 1000 + 1
    explained = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(changed._jdf.queryExecution(), "simple")
    assert "FullOuter" not in explained and explained.index("partial_sum(old_total") < explained.index("REPARTITION_BY_NUM")


def test_totals_without_a_state_are_compared_too(spark):
    columns = "nm_label string, sex_code string, yob int, st_abbr string, total bigint"
    old = spark.createDataFrame([("Ada", "F", 2001, None, 5), ("Ada", "F", 2001, "OH", 7), ("Bo", "M", 2001, None, 6)], columns)
    new = spark.createDataFrame([("Ada", "F", 2001, None, 2), ("Ada", "F", 2001, None, 3), ("Ada", "F", 2001, "OH", 8), ("Cy", "M", 2001, None, 9)], columns)
    assert {tuple(r) for r in R.changed_totals(old, new, 7).collect()} == {("Ada", "F", 2001, "OH", 7, 8), ("Bo", "M", 2001, None, 6, None), ("Cy", "M", 2001, None, None, 9)}
