"""The hand-sized delivery used by the golden tests, as feed lines.

All names and counts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

GOLDEN_FILES = {
    "yob1999.txt": ["Ada,F,12"],
    "yob2000.txt": ["Ada,F,40", "Ada,M,5", "Bea,F,35", "Cy,M,8"],
    "yob2001.txt": ["Ada,F,30", "Nan,F,5"],
    "AK.TXT": ["AK,F,2000,Ada,6", "AK,F,2000,Bea,6"],
    "CA.TXT": ["CA,F,2000,Ada,20", "CA,F,2000,Bea,24", "CA,M,2000,Cy,10", "CA,F,2001,Ada,10"],
    "DC.TXT": ["DC,F,2000,Ada,5"],
    "HI.TXT": ["HI,F,2001,Ada,7"],
    "NY.TXT": ["NY,F,2001,Ada,8"],
    "TX.TXT": ["TX,F,2000,Bea,5", "TX,F,2001,Dee,9"],
}

REGIONS = ("california", "new york", "texas", "district of columbia")

LINES_DDL = "member string, line_no bigint, line string, archive string, received_at timestamp_ntz"


def feed_lines(spark: SparkSession, files: dict[str, list[str]] | None = None, crlf_national: bool = True) -> DataFrame:
    files = GOLDEN_FILES if files is None else files
    stamp = dt.datetime(2017, 3, 3, 9, 0, 0)
    rows = []
    for member, lines in files.items():
        national = member.startswith("yob")
        archive = "national_feed.zip" if national else "by_state_feed.zip"
        for i, line in enumerate(lines, start=1):
            text = line + ("\r" if national and crlf_national else "")
            rows.append((member, i * 10, text, archive, stamp))
    return spark.createDataFrame(rows, LINES_DDL)


def vertices(spark: SparkSession) -> DataFrame:
    rows = []
    order = 0
    for region in REGIONS:
        for k in range(3):
            order += 1
            rows.append((region, 1, order, float(k), float(k)))
    return spark.createDataFrame(rows, "region string, group_id int, vertex_order int, long double, lat double")


def with_changes(base: dict[str, list[str]], **changes: list[str]) -> dict[str, list[str]]:
    files = {k: list(v) for k, v in base.items()}
    for member, lines in changes.items():
        files[member.replace("__", ".")] = lines
    return files
