"""Scans of monthly feed CSV files laid out as ``<root>/YYYY-MM/YYYY-MM-<slug>-street.csv``.

Columns bind by position to a fixed all-text schema (the header line is
skipped, its names ignored) and every row carries ``source_file``, the file's
path relative to the root ('YYYY-MM/YYYY-MM-<slug>-street.csv'), so the rows
look exactly like the stored ``street_reports`` / ``outcome_reports`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise import schemas


def relative_path(spark: SparkSession, root: str) -> F.Column:
    """The path of the row's file below ``root`` (from ``_metadata.file_path``).

    ``root`` may be relative or lack a scheme: its file system says what it stands for.
    A file that does not lie below it raises an error, so no row can get lost.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    prefix = files.makeQualified(path).toUri().getPath().rstrip("/") + "/"
    # Listed paths are URL-encoded but for '+', which decoding would turn into a space.
    listed = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    own = F.regexp_replace(listed, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.when(own.startswith(prefix), F.substring(own, len(prefix) + 1, 2**31 - 1)).otherwise(
        F.raise_error(F.concat(F.lit(f"not below {prefix}: "), own)))


def _scan(spark: SparkSession, root: str, suffix: str, schema) -> DataFrame:
    # One recursive listing of the root is far cheaper than expanding a
    # '*/*-street.csv' glob into one path per file; the folder depth of the
    # layout (exactly one folder below the root) is then kept by a filter.
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("multiLine", False)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", f"*-{suffix}.csv")
        .csv(root)
    )
    rel = relative_path(spark, root)
    return rows.where(rel.rlike(r"^[^/]+/[^/]+$")).select(
        *schema.fieldNames(),
        rel.alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def scan_street_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*/*-street.csv`` under ``root`` as street feed rows."""
    return _scan(spark, root, "street", schemas.STREET_CSV)


def scan_outcome_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*/*-outcomes.csv`` under ``root`` as outcome feed rows."""
    return _scan(spark, root, "outcomes", schemas.OUTCOME_CSV)
