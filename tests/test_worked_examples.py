"""Jobs over one small folder of tables, with every expected row worked out by hand.

All names, counts and requests are made up for the tests.
"""

import datetime as dt

import pytest

from fixture import LINES_DDL, vertices
from givenstats.plans import jobs
from givenstats.states import STATE_CODES

RECEIVED = dt.datetime(2017, 3, 3, 9, 0, 0)
FILES = {
    "yob2000.txt": ["Alexa,F,20\r", "Bea,F,7\r", "Alexa,F,20\r"],
    "CA.TXT": ["CA,F,2000,Alexa,10", "CA,F,2000,Alexa,2", "CA,X,2000,Bea,1", ""],
    "TX.TXT": ["TX,M,2000,Cy,5"],
    "notes.pdf": ["%PDF"],
}
NAMES = [(1, "Alexa"), (2, "Bea"), (2, "Bee"), (3, None)]
FACTS = [
    (1, "F", 2000, "CA", 10),
    (1, "F", 2000, "NY", 5),
    (1, "F", 2001, None, 4),
    (1, "M", 2000, "DC", 3),
    (2, "F", 2000, "CA", 7),
    (9, "F", 2000, "CA", 1),
    (1, "F", 2000, "ca", 2),
    (2, "F", 2001, "CA", None),
]
REQUESTS = [
    (1, "count_by_state", "Alexa", "F", None),
    (2, "count_by_state", "Alexa", "F", None),
    (3, "count_by_state", "alexa", "F", None),
    (4, "count_by_state", "Bee", "F", None),
    (5, "trend", "Alexa", None, 2001),
    (6, "trend", "Alexa", None, None),
    (7, "share_by_state", "Alexa", "F", None),
]
DRAWN = {"CA": "california", "NY": "new york", "TX": "texas", "DC": "district of columbia"}

EXPECTED = {
    "feed_text_lines": [(None if m == "TX.TXT" else "a.zip", m, i, line) for m, lines in FILES.items() if m != "notes.pdf" for i, line in enumerate(lines, 1)],
    "member_manifest": [
        ("yob2000.txt", "a.zip", "national", 2000, 3, RECEIVED),
        ("CA.TXT", "a.zip", "state", None, 4, RECEIVED),
        ("TX.TXT", None, "state", None, 1, RECEIVED),
        ("notes.pdf", "a.zip", "skip", None, 1, RECEIVED),
    ],
    "quarantine_summary": [("CA.TXT", "sex", 1, 3, 3, RECEIVED)],
    "encode_state_rows_job": [("CA.TXT", 1, 1, "F", 2000, "CA", 10), ("CA.TXT", 2, 1, "F", 2000, "CA", 2), ("TX.TXT", 1, 3, "M", 2000, "TX", 5)],
    "state_sums_by_key": [("Alexa", "F", 2000, 12, 2), ("Cy", "M", 2000, 5, 1)],
    "reconciliation_report": [
        ("partial", "Alexa", "F", 2000, "yob2000.txt", 1, 20, 12, 8),
        ("partial", "Alexa", "F", 2000, "yob2000.txt", 3, 20, 12, 8),
        ("national_only", "Bea", "F", 2000, "yob2000.txt", 2, 7, None, 7),
        ("state_only", "Cy", "M", 2000, None, None, None, 5, None),
    ],
    "reconciliation_summary": [("partial", 2, 40, 24, 16), ("national_only", 1, 7, None, 7), ("state_only", 1, None, 5, 0)],
    "repeated_feed_keys": [("national", None, "Alexa", "F", 2000, 2), ("state", "CA", "Alexa", "F", 2000, 2)],
    "refresh_diff": [
        ("Alexa", "F", 2000, "CA", 10, 12),
        ("Alexa", "F", 2000, "NY", 5, None),
        ("Alexa", "F", 2000, "ca", 2, None),
        ("Alexa", "F", 2001, None, 4, None),
        ("Alexa", "M", 2000, "DC", 3, None),
        ("Bea", "F", 2000, "CA", 7, None),
        ("Bee", "F", 2000, "CA", 7, None),
        ("Alexa", "F", 2000, None, None, 16),
        ("Bea", "F", 2000, None, None, 7),
        ("Cy", "M", 2000, "TX", None, 5),
    ],
    "filter_name_sex": [(*FACTS[i], "Alexa") for i in (0, 1, 2, 6)],
    "exclude_states": [FACTS[i] for i in (0, 1, 4, 5, 6, 7)],
    "facts_with_labels": [(*f, label) for f in FACTS for code, label in NAMES if f[0] == code],
    "facts_with_states": [(*FACTS[i], "California") for i in (0, 4, 5, 7)] + [(*FACTS[1], "New York"), (*FACTS[3], "District of Columbia")],
    "sex_totals_by_state": [("california", 18), ("new york", 5)],
    "state_name_totals": [
        ("CA", "Alexa", "F", 10),
        ("NY", "Alexa", "F", 5),
        ("DC", "Alexa", "M", 3),
        ("CA", "Bea", "F", 7),
        ("CA", "Bee", "F", 7),
    ],
    # Code 2 has two labels, so its facts count for both.
    "yearly_totals_by_sex": [(2000, "F", 10 + 5 + 2 + 7 + 7), (2001, "F", 4), (2000, "M", 3)],
    "name_trends_all": [
        ("Alexa", 2000, "F", 17),
        ("Alexa", 2001, "F", 4),
        ("Alexa", 2000, "M", 3),
        ("Bea", 2000, "F", 7),
        ("Bee", 2000, "F", 7),
        ("Bea", 2001, "F", None),
        ("Bee", 2001, "F", None),
    ],
    "unattributed_by_year": [(2000, "F", 25, 0, 0.0), (2001, "F", 4, 4, 1.0), (2000, "M", 3, 0, 0.0)],
    "store_name_dimension": NAMES,
    "name_share_by_state_all": [("california", "Alexa", "F", 10 / 18), ("new york", "Alexa", "F", 1.0), ("california", "Bea", "F", 7 / 18), ("california", "Bee", "F", 7 / 18)],
    "batch_count_by_state_requests": [(1, "california", 10), (1, "new york", 5), (2, "california", 10), (2, "new york", 5), (4, "california", 7)],
    "batch_trend_requests": [(5, 2001, "F", 4), (6, 2000, "F", 17), (6, 2000, "M", 3), (6, 2001, "F", 4)],
    "map_state_coverage": [(code, region, 1, 3) for code, region in DRAWN.items()] + [(code, None, 0, 0) for code in STATE_CODES if code not in DRAWN],
    "feed_name_count_by_state": [("california", 12)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    lines = [(m, i, line, None if m == "TX.TXT" else "a.zip", RECEIVED) for m, some in FILES.items() for i, line in enumerate(some, 1)]
    requests = [(i, kind, name, sex, year, None, RECEIVED) for i, kind, name, sex, year in REQUESTS]
    tables = {
        "feed_lines": spark.createDataFrame(lines + lines[:2], LINES_DDL),  # two lines come twice
        "name_codes": spark.createDataFrame(NAMES, "nm_code bigint, nm_label string"),
        "registry_facts": spark.createDataFrame(FACTS, "nm_code bigint, sex_code string, yob int, st_abbr string, total bigint"),
        "map_vertices": vertices(spark),
        "report_requests": spark.createDataFrame(
            requests, "request_id bigint, report string, nm_label string, sex_code string, min_year smallint, k int, requested_at timestamp_ntz"
        ),
    }
    for name, frame in tables.items():
        frame.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("job", sorted(EXPECTED))
def test_rows_are_those_worked_out_by_hand(spark, folder, job):
    assert sorted(map(tuple, getattr(jobs, job)(spark, folder).collect()), key=str) == sorted(EXPECTED[job], key=str)


def test_requests_of_all_kinds_agree_with_their_reports(spark, folder):
    rows = jobs.batch_report_requests(spark, folder)
    counts = rows.where("report = 'count_by_state'").select("request_id", "state", "total").collect()
    assert sorted(map(tuple, counts)) == EXPECTED["batch_count_by_state_requests"]
    trends = rows.where("report = 'trend'").select("request_id", "yob", "sex", "total").collect()
    assert sorted(map(tuple, trends)) == EXPECTED["batch_trend_requests"]
    shares = rows.where("report = 'share_by_state'").select("request_id", "state", "prop").collect()
    assert sorted(map(tuple, shares)) == [(7, "california", 10 / 18), (7, "new york", 1.0)]
