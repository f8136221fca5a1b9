"""Cut the lineage of iterative plans on storage every executor can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def checkpoint_dir(spark) -> str | None:
    """The session's checkpoint folder: ``spark.checkpoint.dir`` or the SparkContext's."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and written as Parquet, read back with a plan that starts from storage.

    The table goes to the cluster's checkpoint folder (``spark.checkpoint.dir``,
    else the shared job folder), never to a machine-local place, so a lost
    executor cannot lose it; it is computed once, unlike an RDD checkpoint of
    an unpersisted plan.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    if not base:
        from beatwise.plans.ingest import shared_dir

        base = shared_dir(spark)
    path = f"{base.rstrip('/')}/beatwise-lineage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
