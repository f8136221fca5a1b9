"""Publish the four reports of every district together, and keep them current as deliveries arrive.

An edition holds the reports, the counts they are made of, and how those moved
since the edition before. All of it comes from one version of the merged table
and becomes visible in one commit, so readers never see reports of different
states side by side, whenever a publication stops.

The first edition counts the whole table. Later ones start from the counts of the
edition before and add what the updates since then changed, so no unchanged crime
is read again. Only after the table was rebuilt are all crimes counted anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.plans import analytics, ingest, reports, upserts
from beatwise.plans.report_counts import COUNTED, report_counts, sum_counts
from beatwise.sources import table_store, tables

MIXED = ["districtName", "crimeType", "lastOutcome"]

#: What an edition holds beside its counts, each made from them.
REPORTS = {
    "crime_mix": lambda counts: analytics.crime_mix_of(sum_counts(counts, MIXED[:2])),
    "top_locations": lambda counts: analytics.top_locations_of(
        sum_counts(counts.where(F.col("cell_lat").isNotNull()), ["districtName", "cell_lat", "cell_lon"])),
    "top_crimes": lambda counts: reports.top_crimes_of(sum_counts(counts, MIXED[:2]), 3),
    "top_outcomes": lambda counts: analytics.top_outcomes_of(
        sum_counts(counts.where(F.col("crimeType").isNotNull()), MIXED)),
}


def read_report(spark: SparkSession, root: str, name: str, edition: table_store.Commit | None = None) -> DataFrame:
    """A report (a name of REPORTS, 'counts' or 'revisions') of the newest edition at ``root``, or of the given one."""
    edition = edition or table_store.latest_commit(spark, root)
    if edition is None:
        raise table_store.IncompleteTableError(f"nothing has been published at {root}")
    if name not in edition.partitions:
        raise ValueError(f"unknown report {name!r}; known: {sorted(edition.partitions)}")
    return spark.read.parquet(f"{root.rstrip('/')}/{edition.partitions[name]}/{name}")


def _counts_now(spark: SparkSession, table: str, version: table_store.Commit, root: str,
                last: table_store.Commit | None) -> DataFrame:
    """The counts of a table version: the last edition's plus all changes since, or a recount after a rebuild."""
    if last:
        counted = int(last.notes["table_version"])
        newer = [c for c in table_store.commits(spark, table) if counted < c.version <= version.version]
        if all(c.base is not None for c in newer):
            parts = [read_report(spark, root, "counts", last)]
            parts += [spark.read.parquet(c.notes["changes"]) for c in newer if "changes" in c.notes]
            return sum_counts(_union(parts), COUNTED)
    return report_counts(table_store.read_table(spark, table, version))


def _union(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def count_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per district, type and outcome whose number of crimes differs: crimes_before and crimes_after."""
    sides = [counts.withColumn("after", F.lit(new)) for counts, new in ((before, False), (after, True))]
    number = [
        F.sum(F.when(F.col("after") == F.lit(new), F.col("n")).otherwise(0)).alias(name)
        for new, name in ((False, "crimes_before"), (True, "crimes_after"))]
    return _union(sides).groupBy(*MIXED).agg(*number).where(F.col("crimes_before") != F.col("crimes_after"))


def publish(spark: SparkSession, table: str, root: str) -> table_store.Commit:
    """Publish all reports of the merged table's newest version at ``root``; return the edition.

    A version that has been published is left as it is. A publication that
    stops on the way leaves the last edition in place and can be repeated.
    """
    version = upserts.merge_waiting(spark, table)  # changes are counted as entries are merged
    if version is None:
        raise table_store.IncompleteTableError(f"no completed build at {table}")
    last = table_store.latest_commit(spark, root)
    if last and last.notes["table_version"] == str(version.version):
        return last
    build = table_store.new_build_id()
    folder = f"{root.rstrip('/')}/{build}"
    _counts_now(spark, table, version, root, last).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    before = read_report(spark, root, "counts", last) if last else counts.where(F.lit(False))
    count_revisions(before, counts).write.parquet(f"{folder}/revisions")
    for name, report in REPORTS.items():
        report(counts).write.parquet(f"{folder}/{name}")
    return table_store.commit(
        spark, root, {name: build for name in ["counts", "revisions", *REPORTS]}, last,
        {"table_version": str(version.version)})


def publish_monthly_reports_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the delivered files into the table, publish all reports, and return the crime mix of every district."""
    target = target or ingest.job_target(spark, "merged_crimes")
    ingest.ingest(ingest.feeds_stored(spark, data_dir), target, "resume")
    upserts.apply_delivery(spark, target, tables.feed_lines(spark, data_dir), f"{target}_quarantine")
    edition = publish(spark, target, f"{target}_reports")
    return read_report(spark, f"{target}_reports", "crime_mix", edition)


def deliveries_by_month(lines: DataFrame) -> list[tuple[object, DataFrame]]:
    """Delivered lines by the UTC month they arrived in, oldest first: (first day, lines)."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    month = F.trunc(day, "month")
    found = sorted(r[0] for r in lines.select(month).distinct().collect() if r[0])
    return [(m, lines.where(month == F.lit(m))) for m in found]


def report_revisions(spark: SparkSession, table: str, root: str, lines: DataFrame,
                     quarantine: str | None = None) -> DataFrame:
    """Apply deliveries month by month, publish after each, and show how each moved the counts.

    One row per delivery (the first day of its month) and combination of
    district, type and last outcome whose number of crimes it changed.
    """
    publish(spark, table, root)
    moved = []
    for month, delivered in deliveries_by_month(lines):
        earlier = table_store.latest_commit(spark, root)
        upserts.apply_delivery(spark, table, delivered, quarantine)
        edition = publish(spark, table, root)
        revisions = read_report(spark, root, "revisions", edition).select(
            F.lit(month).alias("delivery"), *MIXED, "crimes_before", "crimes_after")
        # A delivery applied before leaves the edition, and so has changed nothing.
        moved.append(revisions.where(F.lit(edition.version != earlier.version)))
    if moved:
        return _union(moved)
    return read_report(spark, root, "revisions").select(
        F.lit(None).cast("date").alias("delivery"), *MIXED, "crimes_before", "crimes_after").where(F.lit(False))


def report_revisions_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the feeds if needed, then apply the delivered lines month by month and list what each month changed."""
    target = target or ingest.job_target(spark, "merged_crimes")
    ingest.ingest(ingest.feeds_stored(spark, data_dir), target, "resume")
    return report_revisions(
        spark, target, f"{target}_reports", tables.feed_lines(spark, data_dir), f"{target}_quarantine")
