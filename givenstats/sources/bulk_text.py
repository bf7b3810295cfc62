"""Tab-separated bulk text for fact rows, with the loader's NULL tokens.

Rows with a state are written with the empty string as the NULL token; rows
attributed to no state go to separate text that spells NULL as ``NULL``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spaces are data, and a doubled quote stands for one, so a backslash is an ordinary character.
_AS_IS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"', "sep": "\t", "header": "false"}

FACT_COLUMNS = ("nm_code", "sex_code", "yob", "st_abbr", "total")


def write_bulk_tsv(rows: DataFrame, path: str, null_token: str) -> None:
    """Writes header-less tab-separated text in the fact column order."""
    (
        rows.select(*FACT_COLUMNS)
        .write.mode("errorifexists")
        .options(**_AS_IS)
        .option("nullValue", null_token)
        .csv(path)
    )


def read_bulk_tsv(spark: SparkSession, path: str, null_token: str, schema: str) -> DataFrame:
    """Reads bulk text back with the same token and the given DDL schema; malformed rows fail the read."""
    return (
        spark.read.schema(schema)
        .options(**_AS_IS)
        .option("nullValue", null_token)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def round_trip(rows: DataFrame, folder: str, schema: str) -> DataFrame:
    """Exports rows as the two bulk files and imports them back.

    Rows in the first file have a state and a sex, so an empty text there is no NULL.
    """
    spark = rows.sparkSession
    write_bulk_tsv(rows.where(F.col("st_abbr").isNotNull()), f"{folder}/state_rows", "")
    write_bulk_tsv(rows.where(F.col("st_abbr").isNull()), f"{folder}/residual_rows", "NULL")
    state_rows = read_bulk_tsv(spark, f"{folder}/state_rows", "", schema)
    filled = {c: F.coalesce(F.col(c), F.lit("")) for c in ("sex_code", "st_abbr")}
    return state_rows.withColumns(filled).unionByName(
        read_bulk_tsv(spark, f"{folder}/residual_rows", "NULL", schema)
    )
