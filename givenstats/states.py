"""The fixed state dimension: the 50 US states and the District of Columbia.

Territories such as PR, GU or VI are deliberately absent, so rows that carry
them fail the state reference check and drop out of state-joined reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Two-letter postal code and English name of each state and DC, sorted by code.
STATES: tuple[tuple[str, str], ...] = (
    ("AK", "Alaska"),
    ("AL", "Alabama"),
    ("AR", "Arkansas"),
    ("AZ", "Arizona"),
    ("CA", "California"),
    ("CO", "Colorado"),
    ("CT", "Connecticut"),
    ("DC", "District of Columbia"),
    ("DE", "Delaware"),
    ("FL", "Florida"),
    ("GA", "Georgia"),
    ("HI", "Hawaii"),
    ("IA", "Iowa"),
    ("ID", "Idaho"),
    ("IL", "Illinois"),
    ("IN", "Indiana"),
    ("KS", "Kansas"),
    ("KY", "Kentucky"),
    ("LA", "Louisiana"),
    ("MA", "Massachusetts"),
    ("MD", "Maryland"),
    ("ME", "Maine"),
    ("MI", "Michigan"),
    ("MN", "Minnesota"),
    ("MO", "Missouri"),
    ("MS", "Mississippi"),
    ("MT", "Montana"),
    ("NC", "North Carolina"),
    ("ND", "North Dakota"),
    ("NE", "Nebraska"),
    ("NH", "New Hampshire"),
    ("NJ", "New Jersey"),
    ("NM", "New Mexico"),
    ("NV", "Nevada"),
    ("NY", "New York"),
    ("OH", "Ohio"),
    ("OK", "Oklahoma"),
    ("OR", "Oregon"),
    ("PA", "Pennsylvania"),
    ("RI", "Rhode Island"),
    ("SC", "South Carolina"),
    ("SD", "South Dakota"),
    ("TN", "Tennessee"),
    ("TX", "Texas"),
    ("UT", "Utah"),
    ("VA", "Virginia"),
    ("VT", "Vermont"),
    ("WA", "Washington"),
    ("WI", "Wisconsin"),
    ("WV", "West Virginia"),
    ("WY", "Wyoming"),
)

STATE_CODES: tuple[str, ...] = tuple(code for code, _ in STATES)

STATES_SCHEMA = T.StructType(
    [
        T.StructField("st_abbr", T.StringType(), False),
        T.StructField("st_name", T.StringType(), False),
    ]
)


def states_dimension(spark: SparkSession) -> DataFrame:
    """The 51-row state dimension as a DataFrame (st_abbr, st_name).

    It is a local relation of fixed size built in the JVM from a ``VALUES``
    list, so joining it with ``F.broadcast`` is always safe, whatever the size
    of the fact side, and its plans involve no Python.
    """
    return spark.sql(f"SELECT st_abbr, st_name FROM {states_values_sql('states')}")


def state_code_at(index_col) -> "F.Column":
    """The state code at a 0-based position of the sorted code list, NULL out of range."""
    codes = F.array(*[F.lit(c) for c in STATE_CODES])
    return F.get(codes, index_col)


def states_values_sql(alias: str = "states") -> str:
    """The state dimension as a SQL ``VALUES`` list, for SQL written against it."""
    rows = ", ".join(f"('{code}', '{name}')" for code, name in STATES)
    return f"(VALUES {rows}) AS {alias}(st_abbr, st_name)"
