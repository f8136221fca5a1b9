"""Apply new deliveries to the stored merged table, and rebuild it as of a past moment.

The stored table keeps, next to the merged columns, each crime's winning
street row and outcome row. Because the winner is a ``max`` over rows,
merging those winners with newly delivered rows gives exactly the table that
a full ingest over all rows would give. An update therefore reads only the
slices that can hold the crimes the delivery names, recomputes their winners,
and rewrites only the slices that hold old or new versions of them. One
commit publishes the new folders together with what the delivery left
beside the table: the lines put in quarantine, the files applied, and how many
crimes each report count gained or lost. Applying rows again changes nothing, so
a delivery can be sent again, whole or with further rows under the same file names.

A force can also withdraw files. The table keeps only winning rows, so the
crimes that those files name are merged anew from the feeds' other rows.
"""

from __future__ import annotations

import functools
import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.functions.parsing import base_name, district_from_file
from beatwise.operators.latest import feed_entries, merge_state, merged_values, state_to_table, stored_entries
from beatwise.operators.lineage import cut_lineage
from beatwise.plans import ingest
from beatwise.plans.feeds import merged_crimes, typed_outcomes, typed_street
from beatwise.plans.report_counts import count_changes
from beatwise.sources import csv_lines, table_store, tables

# File names, without folders, that the example withdrawal takes back: one force's files of 2022.
WITHDRAWN_PATTERN = r"^2022-\d\d-kestmoor-metropolitan-"


# Up to so many crime ids are sent to every task that looks for them, so that the large tables aren't shuffled.
FEW_IDS = 1_000_000
# Entries wait until they are so many times as large as the table. Each merge then makes it several
# times larger, so a stream of any length rewrites little more than the final table.
WAITING_SHARE = 3


def _few(ids: DataFrame) -> tuple[DataFrame, bool]:
    """The ids, marked to be sent to every task if they are few, and whether they are."""
    few = ids.limit(FEW_IDS + 1).count() <= FEW_IDS
    return (F.broadcast(ids) if few else ids), few


def add_entries(spark: SparkSession, target: str, entries: DataFrame) -> table_store.Commit:
    """Add (crime_id, s, o) entries to the table at ``target`` without rewriting it for each few of them.

    Readers see them at once. They are merged into the stored rows when much has gathered, or by the next upsert.
    """
    current = table_store.latest_commit(spark, target)
    if current is None:
        raise table_store.IncompleteTableError(f"no completed build at {target}")
    folder = f"{records_folder(target)}/entries"
    entries.write.parquet(folder)
    added = table_store.commit(spark, target, current.partitions, current, waiting=[*current.waiting, folder])
    if table_store.waiting_share(spark, target, added) < WAITING_SHARE:
        return added
    return merge_waiting(spark, target)


def merge_waiting(spark: SparkSession, target: str) -> table_store.Commit | None:
    """Merge all waiting entries into the stored rows; return the newest commit."""
    current = table_store.latest_commit(spark, target)
    if current is None or not current.waiting:
        return current
    if table_store.waiting_share(spark, target, current) >= WAITING_SHARE:
        return _merge_whole(spark, target, current)
    return upsert_entries(spark, target, spark.createDataFrame([], table_store.ENTRIES))


def _merge_whole(spark: SparkSession, target: str, current: table_store.Commit) -> table_store.Commit:
    """Write the whole table anew with its waiting entries; of many, there is no use in looking for unchanged slices."""
    stored = table_store.read_stored(spark, target, current)
    state = merge_state(stored_entries(stored).unionByName(table_store.read_waiting(spark, current)))
    build = table_store.new_build_id()
    folders = table_store.write_build(state_to_table(state, keep_state=True), target, build, current.slices)
    partitions = {f: build for f in folders}
    changes = f"{records_folder(target)}/changes"
    merged = table_store.read_stored(spark, target, replace(current, partitions=partitions))
    count_changes(stored, merged).write.parquet(changes)
    return table_store.commit(spark, target, partitions, current, {"changes": changes})


def upsert_entries(spark: SparkSession, target: str, entries: DataFrame, notes: dict[str, str] | None = None,
                   replaced: DataFrame | None = None) -> table_store.Commit:
    """Merge (crime_id, s, o) entries into the table at ``target`` and commit the result.

    Only slices of districts that hold a changed crime (before or after) are rewritten.
    Crimes whose winning rows stay the same are left out of the rewrite.
    ``notes`` are published with the commit. ``replaced`` lists crime ids whose
    stored rows are given up: the entries alone then decide about them.
    Entries that wait beside the table are merged, too.
    """
    if replaced is not None:
        merge_waiting(spark, target)
    current = table_store.latest_commit(spark, target)
    if current is None:
        raise table_store.IncompleteTableError(f"no completed build at {target}")
    if current.waiting:
        entries = entries.unionByName(table_store.read_waiting(spark, current))
    # The affected crimes' old rows and new winners are read several times (to find the
    # folders to rewrite, to write and to count them); they are kept in memory for the
    # length of the update, so each is computed once.
    cached: list[DataFrame] = []
    try:
        return _upsert(spark, target, current, entries, notes or {}, replaced, cached)
    finally:
        for df in cached:
            df.unpersist()


def _upsert(spark, target, current, entries, notes, replaced, cached):
    def keep(df: DataFrame) -> DataFrame:
        cached.append(df.persist())
        return df

    ids = keep(entries.select("crime_id").distinct()) if replaced is None else replaced
    ids, few = _few(ids)
    slice_of = functools.partial(table_store.slice_of, slices=current.slices)
    named = {0} if current.slices == 1 else {
        r[0] for r in ids.select(slice_of(F.col("crime_id"))).distinct().collect()}
    stored = table_store.read_stored(
        spark, target, current, [f for f in current.partitions if table_store.folder_slice(f) in named])
    old = keep(stored.join(ids.withColumnRenamed("crime_id", "crimeId"), "crimeId", "left_semi"))
    new_state = merge_state(entries if replaced is not None else stored_entries(old).unionByName(entries))
    before = stored_entries(old).select("crime_id", F.col("s").alias("s_before"), F.col("o").alias("o_before"))
    changed = keep(new_state.join(before, "crime_id", "full").where(
        ~F.col("s").eqNullSafe(F.col("s_before")) | ~F.col("o").eqNullSafe(F.col("o_before"))).select("crime_id", "s", "o"))
    changed_ids = changed.select(F.col("crime_id").alias("crimeId"))
    changed_ids = F.broadcast(changed_ids) if few else changed_ids  # they are among the ids
    new_rows = state_to_table(changed.where(F.col("s").isNotNull() | F.col("o").isNotNull()), keep_state=True)
    old_rows = old.join(changed_ids, "crimeId", "left_semi")
    place = ["districtName", slice_of(F.col("crimeId"))]
    affected = {tuple(r) for r in old_rows.select(*place).union(new_rows.select(*place)).distinct().collect()}
    if not affected:
        return table_store.commit(spark, target, current.partitions, current, notes)
    rewritten = [f for f in current.partitions
                 if (table_store.folder_district(f), table_store.folder_slice(f)) in affected]
    kept = table_store.read_stored(spark, target, current, rewritten).join(changed_ids, "crimeId", "left_anti")
    build = table_store.new_build_id()
    if few:
        folders = table_store.write_build(new_rows, target, build, current.slices, kept)
    else:
        folders = table_store.write_build(kept.unionByName(new_rows), target, build, current.slices)
    changes = f"{records_folder(target)}/changes"
    count_changes(old_rows, new_rows).write.parquet(changes)
    partitions = {f: b for f, b in current.partitions.items() if f not in set(rewritten)} | {f: build for f in folders}
    return table_store.commit(spark, target, partitions, current, {**notes, "changes": changes})


def records_folder(target: str) -> str:
    """A new folder for what an update leaves beside the table."""
    return f"{target.rstrip('/')}/_records/{uuid.uuid4().hex}"


def delivered_street_rows(lines: DataFrame) -> DataFrame:
    """Typed street rows of delivered lines, district taken from the file name after the last '/'."""
    parsed = csv_lines.parse_street_lines(lines)
    return parsed.select("crime_id", "month", district_from_file(base_name("file_name")).alias("districtName"),
                         "crime_type", "last_outcome", "latitude", "longitude")


def delivered_outcome_rows(lines: DataFrame) -> DataFrame:
    return csv_lines.parse_outcome_lines(lines).select("crime_id", "month", "outcome_type")


def _noted(spark: SparkSession, commits, name: str) -> DataFrame | None:
    """The tables of one name that some commits published, as one; None if there are none."""
    folders = [c.notes[name] for c in commits if name in c.notes]
    return spark.read.parquet(*folders) if folders else None


def files_of_lines(lines: DataFrame) -> DataFrame:
    """Per delivered file its number of lines and a digest of them, whatever their order in the table."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.bit_xor(F.xxhash64("line_no", "line")).alias("digest"))


def applied_files(spark: SparkSession, target: str) -> DataFrame | None:
    """The files applied since the table was last built whole: file_name, lines, digest; None if there were none."""
    return _noted(spark, table_store.updates(spark, target), "files")


def apply_delivery(spark: SparkSession, target: str, lines: DataFrame, quarantine: str | None = None,
                   outcomes_only: bool = False) -> table_store.Commit:
    """Apply delivered CSV lines (both feeds, or outcome files only) to the table at ``target``.

    The commit records each file with a digest of its lines. A file sent again
    as it was is skipped, and so are withdrawn files; one sent again with other
    lines is applied. Malformed lines go to a new folder under ``quarantine``
    when given; ``read_quarantine`` reads those of committed deliveries, so a
    delivery that was stopped and sent again counts once.
    """
    suffixes = [csv_lines.OUTCOME_SUFFIX] if outcomes_only else [csv_lines.OUTCOME_SUFFIX, csv_lines.STREET_SUFFIX]
    names = F.col("file_name")
    files = files_of_lines(lines.where(functools.reduce(Column.__or__, map(names.endswith, suffixes))))
    if (known := applied_files(spark, target)) is not None:
        files = files.join(known, ["file_name", "lines", "digest"], "left_anti")
    if (withdrawn := withdrawn_files(spark, target)) is not None:
        files = files.join(withdrawn, files["file_name"] == withdrawn["source_file"], "left_anti")
    folder = f"{records_folder(target)}/files"
    files.write.parquet(folder)
    files = spark.read.schema(files.schema).parquet(folder)
    if files.isEmpty():
        return table_store.latest_commit(spark, target)
    lines = lines.join(files, "file_name", "left_semi")
    notes = {"files": folder}
    if quarantine is not None:
        notes["quarantine"] = f"{quarantine.rstrip('/')}/{table_store.new_build_id()}"
        csv_lines.malformed_lines(lines).write.parquet(notes["quarantine"])
    street = None if outcomes_only else delivered_street_rows(lines)
    return upsert_entries(spark, target, feed_entries(street, delivered_outcome_rows(lines)), notes)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame | None:
    """The malformed lines of all deliveries committed to the table at ``target``; None if there were none."""
    found = _noted(spark, table_store.commits(spark, target), "quarantine")
    return None if found is None else found.drop("build")


def _upsert_job(spark: SparkSession, data_dir: str, target: str | None, outcomes_only: bool) -> DataFrame:
    target = target or ingest.job_target(spark, "merged_crimes")
    ingest.ingest(ingest.feeds_stored(spark, data_dir), target, "resume")
    apply_delivery(spark, target, tables.feed_lines(spark, data_dir), f"{target}_quarantine", outcomes_only)
    return ingest.load_table(spark, target)


def incremental_monthly_upsert_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the feeds if needed, then merge the delivered street and outcome files into the table."""
    return _upsert_job(spark, data_dir, target, outcomes_only=False)


def outcome_upsert_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the feeds if needed, then apply the delivered outcome files to lastOutcome."""
    return _upsert_job(spark, data_dir, target, outcomes_only=True)


# ------------------------------------------------------------ withdrawn files


def withdrawn_files(spark: SparkSession, target: str) -> DataFrame | None:
    """The files taken out of the table since it was last built whole (source_file); None if there were none."""
    return _noted(spark, table_store.updates(spark, target), "withdrawn")


def retract_files(spark: SparkSession, target: str, street_reports: DataFrame, outcome_reports: DataFrame,
                  files: DataFrame) -> table_store.Commit:
    """Take the feed rows of ``files`` (source_file) back out of the table at ``target``.

    The feeds must hold every row that the table was merged from. Crimes that a
    withdrawn file names are merged anew from their other rows, in whatever
    file; one that has none left is gone. All other crimes stay untouched. The
    files stay out of later deliveries, too.
    """
    files = files.select("source_file").distinct()
    if (earlier := withdrawn_files(spark, target)) is not None:
        files = files.unionByName(earlier).distinct()
    named = street_reports.select("crime_id", "source_file").unionByName(outcome_reports.select("crime_id", "source_file"))
    ids = cut_lineage(
        named.where(F.col("crime_id").isNotNull()).join(files, "source_file", "left_semi").select("crime_id").distinct())
    wanted, _ = _few(ids)
    rest = [
        feed.join(files, "source_file", "left_anti").join(wanted, "crime_id", "left_semi")
        for feed in (street_reports, outcome_reports)]
    folder = f"{records_folder(target)}/withdrawn"
    files.write.parquet(folder)
    entries = feed_entries(typed_street(rest[0]), typed_outcomes(rest[1]))
    return upsert_entries(spark, target, entries, {"withdrawn": folder}, replaced=ids)


def retract_feed_files_job(spark: SparkSession, data_dir: str, pattern: str = WITHDRAWN_PATTERN,
                           target: str | None = None) -> DataFrame:
    """Ingest the feeds if needed, then withdraw the files whose name, without folders, matches ``pattern``."""
    target = target or ingest.job_target(spark, "merged_crimes")
    street, outcomes = tables.street_reports(spark, data_dir), tables.outcome_reports(spark, data_dir)
    ingest.ingest(ingest.feeds_stored(spark, data_dir), target, "resume")
    names = street.select("source_file").unionByName(outcomes.select("source_file")).distinct()
    retract_files(spark, target, street, outcomes, names.where(base_name("source_file").rlike(pattern)))
    return ingest.load_table(spark, target)


# ------------------------------------------------------------ time travel


def merged_as_of(street_reports: DataFrame, outcome_reports: DataFrame, as_of) -> DataFrame:
    """The merged table computed only from rows received before ``as_of``."""
    before = F.col("received_at") < F.lit(as_of).cast("timestamp")
    return merged_crimes(street_reports.where(before), outcome_reports.where(before))


def point_in_time_crimes_job(spark: SparkSession, data_dir: str, as_of: str = "2022-01-01 00:00:00") -> DataFrame:
    """The merged table as it stood at ``as_of`` (UTC)."""
    return merged_as_of(tables.street_reports(spark, data_dir), tables.outcome_reports(spark, data_dir),
                        _utc(as_of))


def _utc(text: str):
    import datetime as dt

    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def snapshot_diff(street_reports: DataFrame, outcome_reports: DataFrame, t1, t2) -> DataFrame:
    """crimeId and change of crimes that the merged table has at ``t2``: 'added' since ``t1``, or 'changed'.

    Both states come out of one pass: a crime's winning rows are maxima, taken
    over the rows received before each moment.
    """
    entries = feed_entries(typed_street(street_reports), typed_outcomes(outcome_reports), carry=["received_at"])
    had, has = (F.col("received_at") < F.lit(t).cast("timestamp") for t in (t1, t2))
    states = entries.where(had | has).groupBy("crime_id").agg(*(
        F.max(F.when(known, F.col(part))).alias(f"{part}_{name}")
        for name, known in (("before", had), ("after", has)) for part in ("s", "o")))
    before, after = (F.struct(*merged_values(F.col(f"s_{name}"), F.col(f"o_{name}"))) for name in ("before", "after"))
    change = F.when(F.col("s_before").isNull(), "added").when(~before.eqNullSafe(after), "changed")
    return states.where(F.col("s_after").isNotNull()).select(
        F.col("crime_id").alias("crimeId"), change.alias("change")).where(F.col("change").isNotNull())


def snapshot_diff_job(spark: SparkSession, data_dir: str, t1: str = "2022-01-01 00:00:00",
                      t2: str = "2023-01-01 00:00:00") -> DataFrame:
    street, outcomes = tables.street_reports(spark, data_dir), tables.outcome_reports(spark, data_dir)
    return snapshot_diff(street, outcomes, _utc(t1), _utc(t2))
