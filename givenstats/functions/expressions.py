"""Scalar column expressions.

Everything here is built from ``pyspark.sql.functions`` so that it stays inside
whole-stage code generation; nothing evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647
SHORT_MAX = 32767
LABEL_MAX_CHARS = 20

# A field with the comma before it: quoted if a quote opens it and another ends it, else up to the next comma.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_carriage_return(line) -> Column:
    """Removes one trailing carriage return, as left by CRLF line ends."""
    line = _col(line)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def csv_fields(line) -> Column:
    """Splits one header-less CSV line into an array of field strings.

    Commas separate fields; a field may be wrapped in double quotes, with
    doubled quotes standing for one. A quote inside an unquoted field is text. Lines without quotes, the usual case, take
    a plain split; only quoted lines pay for the quote-aware pattern and the
    per-field unquoting.
    """
    line = _col(line)
    plain = F.split(line, ",", -1)
    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)),
        lambda f: F.when(
            f.rlike('\\A".*"\\z'),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    return F.when(line.contains('"'), quoted).otherwise(plain)


def digits_within(field, max_value: int) -> Column:
    """True when ``field`` is ASCII digits whose value is at most ``max_value``.

    Only digits that surely fit 64 bits once leading zeros go are converted, so
    arbitrarily long inputs neither overflow nor raise under ANSI mode.
    """
    field = _col(field)
    plain = field.rlike(f"\\A0*[0-9]{{1,{len(str(max_value))}}}\\z")
    return plain & (field.try_cast("bigint") <= max_value)


def fits_label(field, max_chars: int = LABEL_MAX_CHARS) -> Column:
    """True when a name is non-empty and at most ``max_chars`` code points once trailing spaces go."""
    n = F.length(F.rtrim(_col(field)))
    return (n >= 1) & (n <= max_chars)


def year_from_member(member) -> Column:
    """The last run of four digits with a character on each side, as SMALLINT; NULL if none."""
    year = F.regexp_extract(_col(member), "(?s)\\A.+([0-9]{4}).+\\z", 1)
    # A cast that fails takes far longer than one of NULL, and most members have no year.
    return F.nullif(year, F.lit("")).try_cast("smallint")


def classify_member(member) -> Column:
    """'skip' for documentation (.pdf), 'national' for yob files, else 'state'; case-sensitive."""
    member = _col(member)
    return (
        F.when(member.endswith(".pdf"), F.lit("skip"))
        .when(member.startswith("yob"), F.lit("national"))
        .otherwise(F.lit("state"))
    )


def region_key(state_name) -> Column:
    """Lower-cased state name, the key map regions use."""
    return F.lower(_col(state_name))


def residual_amount(national, state_sum) -> Column:
    """National count minus the state sum, with a missing sum taken as zero."""
    return _col(national) - F.coalesce(_col(state_sum), F.lit(0))


def share_ratio(part, whole) -> Column:
    """A fraction (not a percentage) as a double; NULL when either side is NULL or the whole is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))


def narrow_total(total) -> Column:
    """Narrows a 64-bit sum to a 32-bit integer; values out of range become NULL."""
    return _col(total).try_cast("int")


def format_label(value, decimals: int = 0) -> Column:
    """Writes a number with '.' between thousands and ',' before decimals, never in exponent form."""
    return F.translate(F.format_number(_col(value), decimals), ",.", ".,")
