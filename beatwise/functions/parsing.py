"""Column expressions that turn the feeds' raw text into typed values.

Every function here returns a Spark ``Column`` built from built-in functions,
so parsing stays inside the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A month is written 'YYYY-MM' (meaning its first day) or 'YYYY-MM-DD'.
MONTH_PATTERN = r"^\d{4}-\d{2}\z"
DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

# A coordinate is a plain decimal number with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Feed file names: 'YYYY-MM-<district-slug>-street.csv' (or '-outcomes.csv').
STREET_FILE_PATTERN = r"^\d{4}-\d{2}-(.+)-street\.csv\z"
OUTCOME_FILE_PATTERN = r"^\d{4}-\d{2}-(.+)-outcomes\.csv\z"
ANY_FEED_FILE_PATTERN = r"^(\d{4}-\d{2})-(.+)-(street|outcomes)\.csv\z"

# A delivery folder named after its month: 'YYYY-MM/'.
FOLDER_MONTH_PATTERN = r"^(\d{4}-\d{2})/"

_MAX_DOUBLE = 1.7976931348623157e308


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_month(text: Column | str) -> Column:
    """'YYYY-MM' -> first day of that month, 'YYYY-MM-DD' -> that day, else NULL.

    Impossible dates such as '2021-13' or '2021-02-30' give NULL.
    """
    t = _col(text)
    return (
        F.when(t.rlike(MONTH_PATTERN), F.try_to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))
        .when(t.rlike(DAY_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    )


def month_start(day: Column | str) -> Column:
    """First day of the month holding ``day``."""
    return F.trunc(_col(day), "month")


def parse_coordinate(text: Column | str) -> Column:
    """The finite double that the space-trimmed text spells as a decimal number, else NULL.

    'NaN', '1e400', '52,48' or a Unicode minus sign all give NULL.
    """
    t = F.trim(_col(text))
    value = t.try_cast("double")
    return F.when(
        t.rlike(DECIMAL_PATTERN) & value.between(-_MAX_DOUBLE, _MAX_DOUBLE), value
    )


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def folder_month_text(path: Column | str) -> Column:
    """'YYYY-MM' when the path starts with a 'YYYY-MM/' folder, else NULL."""
    p = _col(path)
    return F.when(p.rlike(FOLDER_MONTH_PATTERN), F.regexp_extract(p, FOLDER_MONTH_PATTERN, 1))


def district_from_file(path: Column | str, feed: str = "street") -> Column:
    """District name taken from a feed file name, '' when the name does not fit.

    '2021-05/2021-05-avon-and-somerset-street.csv' gives 'avon and somerset';
    only the part after the last '/' is looked at, so folders never matter.
    """
    pattern = STREET_FILE_PATTERN if feed == "street" else OUTCOME_FILE_PATTERN
    slug = F.regexp_extract(base_name(path), pattern, 1)
    return F.regexp_replace(slug, "-", " ")


def month_end_instant(month_text: Column | str) -> Column:
    """First instant, in UTC, of the month after a 'YYYY-MM' text (NULL if it is no month)."""
    nxt = F.add_months(F.try_to_date(F.concat(_col(month_text), F.lit("-01")), "yyyy-MM-dd"), 1)
    return F.make_timestamp(
        F.year(nxt), F.month(nxt), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in days, as a double, from microsecond timestamps."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(86_400_000_000.0)
