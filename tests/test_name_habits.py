"""Changes of a name's sex, alike states, previews and forecasts, against rows worked out by hand. All names are made up for the tests."""

import pytest

from fixture import feed_lines
from givenstats.plans import insights
from givenstats.sources.feed_lines import classify_feed_lines, valid_national, valid_state

FACTS = "nm_code bigint, sex_code string, yob int, st_abbr string, total bigint"
NAMES = "nm_code bigint, nm_label string"


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_names_that_pass_to_the_other_sex(spark):
    facts = [
        (1, "F", 1899, None, 5), (1, "M", 1890, "CA", 3),  # mostly girls
        (1, "F", 1901, None, 4), (1, "M", 1909, "xx", 4),  # as many of both
        (2, "M", 1925, "CA", 9), (1, "F", 1925, "CA", 8),  # mostly boys, with the second code
        (1, "F", 1930, "CA", 1), (1, "F", 1931, "CA", 1), (1, "X", 1931, "CA", 99), (1, "M", 1931, "CA", None), (1, "M", 1870, "CA", 50),
        (3, "F", 1900, None, 5), (3, "M", 1950, None, -5), (9, "M", 1950, None, 5), (4, "M", 1900, None, 1),
    ]
    names = [(1, "Kim"), (2, "Kim"), (3, "Ada"), (4, None)]
    found = insights.names_changing_sex(spark.createDataFrame(facts, FACTS), spark.createDataFrame(names, NAMES))
    assert rows(found) == [("Kim", 1920, "F", "M", 8, 9), ("Kim", 1930, "M", "F", 2, 0)]


def test_states_with_like_habits(spark):
    facts = [
        (1, "F", 2000, "CA", 6), (1, "F", 2001, "CA", 2), (2, "F", 2000, "CA", 2),
        (1, "F", 2000, "NY", 1), (2, "F", 2000, "NY", 1), (1, "M", 2000, "NY", 2),
        (1, "M", 2000, "TX", 5), (1, "F", 2000, "ca", 5), (1, "F", 2000, None, 5), (1, "F", 2000, "AK", 0), (9, "F", 2000, "AL", 5),
    ]
    found = insights.state_similarity(spark.createDataFrame(facts, FACTS), spark.createDataFrame([(1, "Ada"), (2, "Bea")], NAMES))
    assert rows(found) == [("CA", "NY", pytest.approx(0.25 + 0.2), 2), ("CA", "TX", 0.0, 0), ("NY", "TX", 0.5, 1)]


def feeds(spark, files):
    classified = classify_feed_lines(feed_lines(spark, files))
    return valid_national(classified), valid_state(classified)


def test_preview_of_a_delivery(spark):
    stored = feeds(spark, {"yob2016.txt": ["Ada,F,9", "Ada,M,1", "Bea,F,5"], "yob2010.txt": ["Cy,M,7"], "CA.TXT": ["CA,F,2016,Ada,4", "CA,F,2016,Bea,2", ",F,2016,Dee,2"]})
    pending = feeds(spark, {"yob2017.txt": ["Ada,F,8", "Cy,M,6", "Eve,F,5", "Eve,F,5"], "NY_2017.TXT": ["NY,F,2017,Ada,3", ",F,2017,Ada,3"]})
    found = insights.preview_delivery(stored, pending)
    assert found.count() == 52 and found.where("yob <> 2017").isEmpty()
    assert rows(found.where("lines + previous_total > 0")) == [
        ("CA", 2017, 0, 0, 6, 0, 0, 2),
        ("NY", 2017, 1, 3, 0, 1, 1, 0),
        ("US", 2017, 4, 24, 15, 3, 1, 1),
    ]


def test_forecasts_use_earlier_years_alone(spark):
    schema = "nm_label string, sex_code string, yob smallint, total bigint"
    # One name swings around 100, so older years should count; one ended long ago, and one is new in the last year.
    counts = [("Ada", "F", 2000 + i, 100 + (30 if i % 2 else -30)) for i in range(16)] + [("Old", "M", 1950, 8), ("New", "F", 2015, 5)]
    found = {(r.nm_label, r.yob): r for r in insights.forecast_next_year(spark.createDataFrame(counts, schema)).collect()}
    assert set(found) == {("Ada", 2015), ("Ada", 2016), ("Old", 2015), ("Old", 2016), ("New", 2016)}
    ada = found["Ada", 2015]
    assert (ada.previous, ada.actual) == (70, 130) and abs(ada.forecast - ada.actual) < abs(ada.previous - ada.actual)
    assert (found["Ada", 2016].previous, found["Ada", 2016].actual) == (130, None)
    assert 0 <= found["Old", 2016].forecast < 0.01 and found["Old", 2015].actual == 0
    # What came later does not change the forecast for 2015.
    changed = [c if c[2] < 2015 else (*c[:3], 999) for c in counts]
    again = {(r.nm_label, r.yob): r.forecast for r in insights.forecast_next_year(spark.createDataFrame(changed, schema)).collect()}
    assert again["Ada", 2015] == ada.forecast
    assert insights.forecast_next_year(spark.createDataFrame([], schema)).isEmpty()
