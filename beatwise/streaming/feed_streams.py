"""Stateful and stateless streaming jobs over the feeds.

* ``start_outcome_state``: the current outcome of every crime id, kept in
  Spark's checkpointed state store by a streaming ``max(struct)`` aggregation.
* ``start_monthly_counts``: distinct crime ids per district and month among
  rows that arrive on time; duplicates are dropped within a watermark on the
  arrival time that outlasts a month's lateness limit, so each month's state
  is released once its limit has passed.
* ``start_late_rows``: rows that arrive after their month's lateness limit,
  written unchanged to a side table.
* ``start_feed_files``: whole CSV files as they land, split into parsed street
  rows, parsed outcome rows and quarantined lines.

Every job writes each micro-batch to ``query=<checkpoint>/epoch=<n>/run=<id>``.
A batch replayed after a restart is written again; readers take one completed
run per batch, so it counts once, and a write cut off midway is never read. A
new checkpoint has a folder of its own. Nothing is deleted.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatwise.functions.parsing import (
    district_from_file, folder_month_text, month_end_instant, parse_month,
)
from beatwise.sources import csv_lines, table_store
from beatwise.sources.csv_files import relative_path

# Rows of a month count when they arrive at most this long after the month ends.
LATENESS_DAYS = 60
# How far rows may be out of order of arrival in the monthly counts. On-time rows of a month arrive within about
# 92 days of its start, so each key is kept long enough to see every on-time duplicate.
WATERMARK_DAYS = 100


def _completed_runs(spark: SparkSession, root: str) -> list[str]:
    """One completed run of every batch of every query."""
    fs = table_store._FS(spark, root)
    runs = []
    for query in (q for q in fs.list_names() if q.startswith("query=")):
        for epoch in (e for e in fs.list_names(query) if e.startswith("epoch=")):
            done = [r for r in fs.list_names(query, epoch) if r.startswith("run=") and fs.exists(query, epoch, r, "_SUCCESS")]
            runs += [f"{query}/{epoch}/{r}" for r in sorted(done)[:1]]
    return sorted(runs)


def write_epoch(df: DataFrame, root: str, checkpoint: str, epoch: int) -> None:
    """Write one micro-batch of the query with this checkpoint, also if it was written before."""
    query = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/query={query}/epoch={epoch}/run={uuid.uuid4().hex}")


def read_epochs(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All completed micro-batch outputs under ``root``, with their ``epoch``."""
    runs = _completed_runs(spark, root)
    full = f"{schema}, query string, epoch bigint, run string"
    if not runs:
        return spark.createDataFrame([], full)
    base = root.rstrip("/")
    return spark.read.schema(full).option("basePath", base).parquet(*[f"{base}/{r}" for r in runs])


def _start(df: DataFrame, checkpoint: str, fn, available_now: bool, mode: str = "append") -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    return (w.trigger(availableNow=True) if available_now else w).start()


# ------------------------------------------------------------ current outcome per crime

def start_outcome_state(outcome_stream: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Stream the winning outcome row per crime id; each batch writes the ids it changed."""
    month = parse_month("month")
    best = (
        outcome_stream.where(F.col("crime_id").isNotNull())
        .groupBy("crime_id")
        .agg(F.max(F.struct(month.alias("month"), F.col("outcome_type"))).alias("best"))
        .select("crime_id", "best.month", "best.outcome_type")
    )
    return _start(best, checkpoint, lambda b, e: write_epoch(b, sink, checkpoint, e), available_now, "update")


def read_outcome_state(spark: SparkSession, sink: str) -> DataFrame:
    """crime_id, month, outcome_type: the winning value of every id over all batches."""
    changes = read_epochs(spark, sink, "crime_id string, month date, outcome_type string")
    latest = changes.groupBy("crime_id").agg(F.max(F.struct("month", "outcome_type")).alias("b"))
    return latest.select("crime_id", "b.month", "b.outcome_type")


# ------------------------------------------------------------ lateness

def on_time(received: str = "received_at") -> F.Column:
    """True when a row arrives within LATENESS_DAYS after its folder month ends (NULL: no folder month)."""
    # Counted in microseconds, so that no clock change of the session's time zone moves the limit.
    late_by = F.unix_micros(F.col(received)) - F.unix_micros(month_end_instant(folder_month_text("source_file")))
    return late_by <= LATENESS_DAYS * 86_400_000_000


def start_monthly_counts(street_stream: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Stream distinct on-time crime ids per (districtName, month) into count deltas."""
    month_text = folder_month_text("source_file")
    rows = street_stream.where(F.col("crime_id").isNotNull() & month_text.isNotNull() & on_time()).select(
        district_from_file("source_file").alias("districtName"),
        F.to_date(F.concat(month_text, F.lit("-01"))).alias("month"),
        "crime_id", "received_at",
    )
    fresh = rows.withWatermark("received_at", f"{WATERMARK_DAYS} days").dropDuplicatesWithinWatermark(
        ["districtName", "month", "crime_id"])

    def apply(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.groupBy("districtName", "month").agg(
            F.count(F.lit(1)).alias("crimes"), F.max("received_at").alias("latest")), sink, checkpoint, epoch)

    return _start(fresh, checkpoint, apply, available_now)


def read_monthly_counts(spark: SparkSession, sink: str, final_only: bool = False) -> DataFrame:
    """districtName, month, crimes so far; ``final_only`` keeps the months that no later row can change.

    A month is final once the watermark has passed its lateness limit: the
    stream drops whatever arrives for it from then on.
    """
    deltas = read_epochs(spark, sink, "districtName string, month date, crimes bigint, latest timestamp")
    if final_only:
        newest = deltas.agg(F.max(F.unix_micros("latest"))).first()[0] or 0
        limit = F.unix_micros(month_end_instant(F.date_format("month", "yyyy-MM"))) + LATENESS_DAYS * 86_400_000_000
        deltas = deltas.where(limit < F.lit(newest - WATERMARK_DAYS * 86_400_000_000))
    return deltas.groupBy("districtName", "month").agg(F.sum("crimes").cast("bigint").alias("crimes"))


def start_late_rows(street_stream: DataFrame, sink: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Stream street rows that miss their month's lateness limit to a Parquet side table."""
    late = street_stream.where(folder_month_text("source_file").isNotNull() & ~on_time())
    w = late.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


# ------------------------------------------------------------ raw files

def lines_of_files(files: DataFrame, root: str) -> DataFrame:
    """(file_name, line_no, line) from whole-file rows (``value``) of a ``wholetext`` text stream.

    file_name is the path below ``root``; a final newline ends the last line
    and does not start another.
    """
    rel = relative_path(files.sparkSession, root)
    body = F.regexp_replace(F.col("value"), "\n\\z", "")
    return files.select(rel.alias("file_name"), F.posexplode(F.split(body, "\n")).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def start_feed_files(spark: SparkSession, landing: str, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Parse CSV files landing under ``landing`` (each read whole) into street, outcomes, quarantine tables."""
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = lines_of_files(reader.load(landing).select("value", "_metadata"), landing)

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            write_epoch(csv_lines.parse_street_lines(batch), f"{out}/street", checkpoint, epoch)
            write_epoch(csv_lines.parse_outcome_lines(batch), f"{out}/outcomes", checkpoint, epoch)
            write_epoch(csv_lines.malformed_lines(batch), f"{out}/quarantine", checkpoint, epoch)
        finally:
            batch.unpersist()

    return _start(lines, checkpoint, apply, available_now)
