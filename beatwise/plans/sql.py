"""SQL access to the merged table through the session view ``data``."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from beatwise.plans import ingest

# The documented example query: merged crimes per district.
DISTRICT_COUNTS_SQL = "SELECT districtName, COUNT(1) AS crime_count FROM data GROUP BY districtName"

# A report written as parameterized SQL: the table is bound with IDENTIFIER,
# the district and the limit as named parameters, never pasted into the text.
TOP_CELLS_SQL = """
SELECT concat(coalesce(string(try_cast(lat AS DECIMAL(30, 1))), string(lat)), '00000') AS latitude,
       concat(coalesce(string(try_cast(lon AS DECIMAL(30, 1))), string(lon)), '00000') AS longitude,
       concat(CAST(round(n / sum(n) OVER () * 100, 1) + 0.0 AS STRING), '%') AS cn
FROM (SELECT round(latitude, 1) + 0.0 AS lat, round(longitude, 1) + 0.0 AS lon, count(1) AS n
      FROM IDENTIFIER(:table)
      WHERE districtName = :district AND latitude IS NOT NULL
      GROUP BY 1, 2) cells
ORDER BY n DESC, lat ASC NULLS LAST, lon ASC NULLS LAST
LIMIT :top
"""


def run_sql(spark: SparkSession, text: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run SQL text (optionally with named parameters) and return a lazy DataFrame.

    Empty or blank text is a ValueError.
    """
    if not isinstance(text, str) or not text.strip():
        raise ValueError("query text must not be empty")
    return spark.sql(text, args=args) if args else spark.sql(text)


def query_rows(spark: SparkSession, text: str, args: dict[str, Any] | None = None) -> list:
    """Run SQL text and collect its rows (for interactive use on small results)."""
    return run_sql(spark, text, args).collect()


def adhoc_sql_query_job(
    spark: SparkSession, data_dir: str, text: str = DISTRICT_COUNTS_SQL, target: str | None = None
) -> DataFrame:
    """Make sure the merged table exists, register ``data``, and run the given SQL over it."""
    ingest.load_crimes_view_job(spark, data_dir, target)
    return run_sql(spark, text)


def adhoc_district_counts_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The documented example query over ``data``: districtName, crime_count."""
    return adhoc_sql_query_job(spark, data_dir, DISTRICT_COUNTS_SQL, target)


def sql_parameterized_top_cells_job(
    spark: SparkSession, data_dir: str, district: str = "kestmoor metropolitan", top: int = 3,
    target: str | None = None,
) -> DataFrame:
    """The busiest-cells report as SQL over ``data``, with the table, district and limit bound."""
    from beatwise.operators.ranking import check_top

    ingest.load_crimes_view_job(spark, data_dir, target)
    return run_sql(spark, TOP_CELLS_SQL, {"table": ingest.VIEW_NAME, "district": district,
                                          "top": check_top(top)})
