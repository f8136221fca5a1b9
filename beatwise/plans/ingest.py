"""Build the merged crime table from the feeds and keep it as Parquet.

``ingest`` writes the table once: a complete table is left as it is, a
target that exists without a completed build is an error (``rebuild`` or
``resume`` it). ``rebuild`` always writes a fresh build and makes it the
table. ``resume`` finishes whatever an interrupted ingest left behind.
"""

from __future__ import annotations

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from beatwise.plans.feeds import merged_crimes
from beatwise.sources import table_store, tables
from beatwise.sources.table_store import IncompleteTableError

log = logging.getLogger(__name__)

VIEW_NAME = "data"


def _build(merged: DataFrame, target: str, slices: int) -> None:
    spark = merged.sparkSession
    build = table_store.new_build_id()
    folders = table_store.write_build(merged, target, build, slices)
    table_store.commit(spark, target, {f: build for f in folders}, slices=slices)


def ingest(merged: DataFrame, target: str, mode: str = "once", slices: int = table_store.SLICES) -> bool:
    """Write ``merged`` to ``target``; return True if a build was written.

    Each district's crimes are dealt over ``slices`` folders, the unit that
    updates read and rewrite.

    mode 'once': skip a complete table, fail on an incomplete one.
    mode 'rebuild': always write a new build and make it the table.
    mode 'resume': skip a complete table, rebuild an incomplete one.
    """
    if mode not in ("once", "rebuild", "resume"):
        raise ValueError(f"unknown ingest mode {mode!r}")
    state = table_store.table_state(merged.sparkSession, target)
    if mode != "rebuild" and state == "complete":
        log.warning("table at %s is complete; ingest skipped", target)
        return False
    if mode == "once" and state == "incomplete":
        raise IncompleteTableError(
            f"{target} exists without a completed build; run a rebuild or resume"
        )
    _build(merged, target, slices)
    return True


def load_table(spark: SparkSession, target: str) -> DataFrame:
    """The merged table as last committed, columns in their documented order."""
    return table_store.read_table(spark, target)


def register_view(spark: SparkSession, target: str, name: str = VIEW_NAME) -> DataFrame:
    """Expose the merged table to SQL as a session view (``data`` by default)."""
    df = load_table(spark, target)
    df.createOrReplaceTempView(name)
    return df


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs: ``spark.checkpoint.dir``, else the warehouse on a local master.

    The warehouse may be a folder of one machine, so on a cluster the setting must be there.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        d = spark.conf.get("spark.sql.warehouse.dir") + "/_beatwise"
    return d.rstrip("/")


def job_target(spark: SparkSession, name: str) -> str:
    """A new, unique table location under the shared scratch folder."""
    return f"{shared_dir(spark)}/beatwise/{name}-{uuid.uuid4().hex}"


def feeds_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged table computed from the stored feeds (not written)."""
    return merged_crimes(tables.street_reports(spark, data_dir), tables.outcome_reports(spark, data_dir))


def feeds_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged table with its winning rows, as the table store keeps it."""
    return merged_crimes(
        tables.street_reports(spark, data_dir), tables.outcome_reports(spark, data_dir), keep_state=True)


def ingest_merged_crimes_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the feeds under ``data_dir`` into ``target`` (written once) and read it back."""
    target = target or job_target(spark, "merged_crimes")
    ingest(feeds_stored(spark, data_dir), target, "once")
    return load_table(spark, target)


def rebuild_merged_crimes_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the table at ``target`` with a fresh build from the current feeds."""
    target = target or job_target(spark, "merged_crimes")
    ingest(feeds_stored(spark, data_dir), target, "rebuild")
    return load_table(spark, target)


def resume_ingest_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Finish an ingest that was stopped: keep a complete table, rebuild an incomplete one."""
    target = target or job_target(spark, "merged_crimes")
    ingest(feeds_stored(spark, data_dir), target, "resume")
    return load_table(spark, target)


def load_crimes_view_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest if needed, then read the table back and register it as the view ``data``."""
    target = target or job_target(spark, "merged_crimes")
    ingest(feeds_stored(spark, data_dir), target, "resume")
    return register_view(spark, target)


def csv_ingest_job(spark: SparkSession, csv_root: str, target: str | None = None) -> DataFrame:
    """Ingest monthly CSV files under ``csv_root`` (``*/*-street.csv``, ``*/*-outcomes.csv``) and read back."""
    from beatwise.sources.csv_files import scan_outcome_csv, scan_street_csv

    target = target or job_target(spark, "merged_crimes")
    stored = merged_crimes(scan_street_csv(spark, csv_root), scan_outcome_csv(spark, csv_root), keep_state=True)
    ingest(stored, target, "once")
    return load_table(spark, target)
