"""Integrity rules of the warehouse, as distributed queries.

Parquet tables enforce no keys, references or domains, so each rule is a query
that returns its violating rows. A build publishes only when all six find
nothing. Every rule is one pass over a table, or one join against the name
dimension; none gathers rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givenstats.functions.expressions import INT_MAX, LABEL_MAX_CHARS, SHORT_MAX
from givenstats.states import STATE_CODES

NAME_REQUIRED = ("nm_code", "nm_label")
FACT_REQUIRED = ("nm_code", "sex_code", "yob", "total")
RULES = ("name_fk", "state_fk", "sex_domain", "unique", "not_null", "type_bounds")


def _unknown_state() -> Column:
    return F.col("st_abbr").isNotNull() & ~F.col("st_abbr").isin(*STATE_CODES)


def _unknown_sex() -> Column:
    return F.col("sex_code").isNotNull() & ~F.col("sex_code").isin("F", "M")


def check_name_fk(facts: DataFrame, names: DataFrame) -> DataFrame:
    """Fact rows whose code is absent from the name dimension, as often as they occur."""
    return facts.join(names.select("nm_code"), "nm_code", "left_anti")


def check_state_fk(facts: DataFrame) -> DataFrame:
    """Fact rows whose state is set but is not one of the 51 codes, compared exactly."""
    return facts.where(_unknown_state())


def check_sex_domain(facts: DataFrame) -> DataFrame:
    """Fact rows whose sex is set but is neither 'F' nor 'M'."""
    return facts.where(_unknown_sex())


def check_unique(names: DataFrame) -> DataFrame:
    """Codes and labels held by more than one dimension row: ``column_name, bad_value, n_rows``."""
    parts = []
    for column in ("nm_code", "nm_label"):
        parts.append(
            names.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("bad_value"),
                "n_rows",
            )
        )
    return parts[0].unionByName(parts[1])


def _null_counts(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("nulls"))
                for c in columns
            ]
        )
    )
    return counts.select(rows.alias("r")).select("r.*").where(F.col("nulls") > 0)


def check_not_null(
    names: DataFrame,
    facts: DataFrame,
    names_table: str = "names",
    facts_table: str = "registries",
) -> DataFrame:
    """NULL counts per required column: ``table_name, column_name, nulls``; only the fact's state may be NULL."""
    return _null_counts(names, names_table, NAME_REQUIRED).unionByName(
        _null_counts(facts, facts_table, FACT_REQUIRED)
    )


def _too_long(column: str, max_chars: int):
    return F.length(F.rtrim(F.col(column))) > max_chars


def _out_of_range(column: str, bound: int):
    c = F.col(column)
    return (c < -bound - 1) | (c > bound)


def _fact_bounds() -> list[tuple[str, Column]]:
    """Fact columns with the condition that a value does not fit."""
    return [
        ("sex_code", _too_long("sex_code", 1)),
        ("st_abbr", _too_long("st_abbr", 2)),
        ("yob", _out_of_range("yob", SHORT_MAX)),
        ("total", _out_of_range("total", INT_MAX)),
    ]


def check_type_bounds(
    names: DataFrame,
    facts: DataFrame,
    names_table: str = "names",
    facts_table: str = "registries",
) -> DataFrame:
    """Values that do not fit the stored types, per distinct value: ``table_name, column_name, bad_value, n_rows``.

    Strings are measured in code points after trailing spaces; the year must fit
    16 bits and the total 32. Only offending rows leave the map side, where
    they are counted per value before the shuffle.
    """
    label_rows = names.where(_too_long("nm_label", LABEL_MAX_CHARS)).select(
        F.lit(names_table).alias("table_name"),
        F.lit("nm_label").alias("column_name"),
        F.col("nm_label").alias("bad_value"),
    )
    offending = F.filter(
        F.array(
            *[
                F.when(
                    cond,
                    F.struct(F.lit(col).alias("column_name"), F.col(col).cast("string").alias("bad_value")),
                )
                for col, cond in _fact_bounds()
            ]
        ),
        lambda x: x.isNotNull(),
    )
    fact_rows = (
        facts.select(F.explode(offending).alias("v"))
        .select(F.lit(facts_table).alias("table_name"), "v.column_name", "v.bad_value")
    )
    return (
        label_rows.unionByName(fact_rows)
        .groupBy("table_name", "column_name", "bad_value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def validate_warehouse(names: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per rule: ``rule, violations, passed``, including rules that find nothing.

    The counts are those of the single rules, found together: facts are read once and summed
    per name code, and only these sums meet the name dimension.
    """

    def broken(*conditions: Column) -> Column:
        return F.sum(sum((F.when(c, 1).otherwise(0) for c in conditions), F.lit(0).cast("bigint")))

    by_code = facts.groupBy("nm_code").agg(
        F.count(F.lit(1)).alias("facts"),
        broken(_unknown_state()).alias("state_fk"),
        broken(_unknown_sex()).alias("sex_domain"),
        broken(*(F.col(c).isNull() for c in FACT_REQUIRED)).alias("fact_nulls"),
        broken(*(condition for _, condition in _fact_bounds())).alias("fact_bounds"),
    )
    codes = names.groupBy("nm_code").agg(
        F.count(F.lit(1)).alias("held"),
        broken(*(F.col(c).isNull() for c in NAME_REQUIRED)).alias("name_nulls"),
        broken(_too_long("nm_label", LABEL_MAX_CHARS)).alias("name_bounds"),
    )
    met = by_code.join(codes, "nm_code", "full_outer").select(
        F.when(F.col("held").isNull(), F.col("facts")).alias("name_fk"),
        "state_fk",
        "sex_domain",
        F.when(F.col("nm_code").isNotNull() & (F.col("held") > 1), F.col("held")).alias("unique"),
        (F.coalesce("fact_nulls", F.lit(0)) + F.coalesce("name_nulls", F.lit(0))).alias("not_null"),
        (F.coalesce("fact_bounds", F.lit(0)) + F.coalesce("name_bounds", F.lit(0))).alias("type_bounds"),
    )
    labels = names.where(F.col("nm_label").isNotNull()).groupBy("nm_label").agg(F.count(F.lit(1)).alias("unique")).where("unique > 1")
    found = met.unionByName(labels.select("unique"), allowMissingColumns=True)
    total = found.agg(*(F.coalesce(F.sum(rule), F.lit(0)).alias(rule) for rule in RULES))
    rows = total.select(F.inline(F.array(*(F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule in RULES))))
    return rows.select("rule", "violations", (F.col("violations") == 0).alias("passed"))


class ValidationError(RuntimeError):
    """Raised when a built warehouse breaks an integrity rule and must not be published."""


def assert_valid(names: DataFrame, facts: DataFrame) -> list[tuple[str, int]]:
    """Runs all rules; raises ``ValidationError`` naming the failed ones. Returns the six counts."""
    rows = [(r["rule"], int(r["violations"])) for r in validate_warehouse(names, facts).collect()]
    failed = [f"{rule}={n}" for rule, n in rows if n]
    if failed:
        raise ValidationError("integrity rules failed: " + ", ".join(failed))
    return rows
