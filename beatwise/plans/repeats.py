"""Near repeats: crimes followed in the next month by another of their type close by.

The feeds place crimes on shared map points, so crimes of one type, month and
position are counted once and compared as one point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.operators.followed import followed
from beatwise.operators.lineage import cut_lineage
from beatwise.plans.feeds import chosen_street_rows
from beatwise.sources import tables


def near_repeat_rates(chosen: DataFrame, radius_km: float = 0.2) -> DataFrame:
    """Per crime type: its crimes, those followed within ``radius_km`` in the next calendar month, and their share.

    Only crimes with a month, a type and a position count. Crimes of the last
    month count as not followed.
    """
    month = (F.year("month") * 12 + F.month("month")).alias("month_no")
    # Adding 0.0 makes a position of -0.0 equal 0.0.
    position = [(F.col(c) + F.lit(0.0)).alias(c) for c in ("latitude", "longitude")]
    points = (
        chosen.where(F.col("month").isNotNull() & F.col("crime_type").isNotNull()
                     & F.col("longitude").isNotNull() & F.col("latitude").between(-90.0, 90.0))
        .groupBy("crime_type", month, *position)
        .agg(F.count(F.lit(1)).alias("crimes"))
    )
    marked = followed(cut_lineage(points), "crime_type", "month_no", radius_km)
    rates = marked.groupBy("crime_type").agg(
        F.sum("crimes").alias("crimes"), F.sum(F.when(F.col("followed"), F.col("crimes")).otherwise(0)).alias("followed"))
    return rates.withColumn("share", F.col("followed") / F.col("crimes"))


def near_repeat_rates_job(spark: SparkSession, data_dir: str, radius_km: float = 0.2) -> DataFrame:
    return near_repeat_rates(chosen_street_rows(tables.street_reports(spark, data_dir)), radius_km)
