"""Parse raw CSV lines (one row per physical line) into typed feed rows.

Deliveries arrive as text lines with their file name and line number. The
parser works line by line with built-in regular-expression functions, so it
runs in the JVM over any number of partitions:

* a trailing carriage return and a leading byte-order mark are removed;
* fields split at commas outside double quotes; a quoted field loses its
  quotes and ``""`` inside it becomes ``"``; an empty field is NULL;
* line 1 of each file is the header and gives no row;
* a data line is accepted only when it has exactly the expected number of
  fields and no quoted field left open; every other data line is set aside
  with a reason: 'blank', 'open_quote', 'too_few_fields' or 'too_many_fields'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwise import schemas
from beatwise.functions.parsing import parse_coordinate, parse_month

# One field: a quoted part (closed) plus any text up to the next comma, or
# unquoted text not starting with a quote, or nothing. Loops run over
# character classes, not groups, so long fields never deepen the regex stack.
_QUOTED_PART = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED_PART}[^,]*+|[^",][^,]*+|)'
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+$"
_QUOTED = r'^"([^"]*+(?:""[^"]*+)*+)"(.*)$'

STREET_SUFFIX = "-street.csv"
OUTCOME_SUFFIX = "-outcomes.csv"


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), "^\ufeff", "")


def split_fields(line: Column) -> Column:
    """Array of field values of a well-formed CSV line (quotes removed, '' -> NULL)."""
    # Prefixing a comma makes every field start with one, so empty fields are kept.
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1)
    return F.transform(
        raw,
        lambda f: F.nullif(
            F.when(
                f.startswith('"'),
                F.concat(
                    F.regexp_replace(F.regexp_extract(f, _QUOTED, 1), '""', '"'),
                    F.regexp_extract(f, _QUOTED, 2),
                ),
            ).otherwise(f),
            F.lit(""),
        ),
    )


def _classified(lines: DataFrame, suffix: str, expected: int) -> DataFrame:
    """Data lines of one feed with their fields and a rejection reason (NULL = accepted)."""
    body = clean_line(F.col("line"))
    fields = split_fields(body)
    n = F.size(fields)
    reason = (
        F.when(body == "", F.lit("blank"))
        .when(~body.rlike(_WELL_FORMED), F.lit("open_quote"))
        .when(n < expected, F.lit("too_few_fields"))
        .when(n > expected, F.lit("too_many_fields"))
    )
    return (
        lines.where(F.col("file_name").endswith(suffix) & (F.col("line_no") > 1))
        .select("file_name", "line_no", "line", fields.alias("fields"), reason.alias("reason"))
    )


def _typed(classified: DataFrame, columns: list[str]) -> DataFrame:
    kinds = {"month": parse_month, "longitude": parse_coordinate, "latitude": parse_coordinate}
    cols = []
    for i, name in enumerate(columns):
        value = F.col("fields")[i]
        cols.append((kinds[name](value) if name in kinds else value).alias(name))
    return classified.where(F.col("reason").isNull()).select("file_name", "line_no", *cols)


def parse_street_lines(lines: DataFrame) -> DataFrame:
    """Accepted street lines as typed rows (file_name, line_no and the 12 street columns)."""
    cols = schemas.STREET_CSV_COLUMNS
    return _typed(_classified(lines, STREET_SUFFIX, len(cols)), cols)


def parse_outcome_lines(lines: DataFrame) -> DataFrame:
    """Accepted outcome lines as typed rows (file_name, line_no and the 10 outcome columns)."""
    cols = schemas.OUTCOME_CSV_COLUMNS
    return _typed(_classified(lines, OUTCOME_SUFFIX, len(cols)), cols)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines of either feed that cannot be parsed: file_name, line_no, line, reason."""
    street = _classified(lines, STREET_SUFFIX, len(schemas.STREET_CSV_COLUMNS))
    outcome = _classified(lines, OUTCOME_SUFFIX, len(schemas.OUTCOME_CSV_COLUMNS))
    return (
        street.unionByName(outcome)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )
