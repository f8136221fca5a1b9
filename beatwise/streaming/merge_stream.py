"""Keep the merged crime table current as feed rows stream in.

Street and outcome rows arrive as streaming DataFrames (for example a file
source over a landing folder). Each micro-batch is turned into merge entries
and added to the table through ``foreachBatch``. Entries wait beside the stored
rows, where readers see them, until enough have gathered to merge them with the
same max-merge upsert as batch deliveries. Because the merge is a ``max`` over rows, applying a batch
again after a restart gives the same table, and the order in which rows
arrive never changes the result. No batch is ever skipped, so a stream that
starts anew with another checkpoint loses nothing.
Offsets and progress live in the query's checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from beatwise import schemas
from beatwise.operators.latest import feed_entries
from beatwise.plans import ingest
from beatwise.plans.feeds import typed_outcomes, typed_street
from beatwise.plans.upserts import add_entries
from beatwise.sources import table_store


def ensure_table(spark: SparkSession, target: str, slices: int = table_store.SLICES) -> None:
    """Create an empty committed table at ``target`` unless one is complete already."""
    if table_store.table_state(spark, target) != "complete":
        ingest.ingest(spark.createDataFrame([], schemas.STORED), target, "resume", slices)


def merge_entries_stream(street_stream: DataFrame | None, outcome_stream: DataFrame | None) -> DataFrame:
    """Typed merge entries (crime_id, s, o) of street and/or outcome feed streams."""
    street = typed_street(street_stream) if street_stream is not None else None
    outcomes = typed_outcomes(outcome_stream) if outcome_stream is not None else None
    return feed_entries(street, outcomes)


def _apply_batch(target: str):
    def apply(batch: DataFrame, epoch: int) -> None:
        add_entries(batch.sparkSession, target, batch.select("crime_id", "s", "o"))

    return apply


def start_merge_stream(
    street_stream: DataFrame | None,
    outcome_stream: DataFrame | None,
    target: str,
    checkpoint: str,
    name: str = "merged_crimes",
    available_now: bool = True,
    slices: int = table_store.SLICES,
) -> StreamingQuery:
    """Start the streaming merge into the table at ``target``; returns the running query.

    A new table deals each district's crimes over ``slices``: the more, the less
    of it a small update rewrites.
    """
    spark = (street_stream if street_stream is not None else outcome_stream).sparkSession
    ensure_table(spark, target, slices)
    writer = (
        merge_entries_stream(street_stream, outcome_stream)
        .writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_apply_batch(target))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def feed_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet feed files landing under ``path``, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
