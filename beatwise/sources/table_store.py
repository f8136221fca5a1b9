"""A Parquet table with atomic, versioned commits, partitioned by district and by a hash of the crime id.

Layout under the table root::

    <root>/build=<id>/districtName=<value>/slice=<n>/part-*.parquet   data, one folder per build
    <root>/_commits/<version>.json                                    one file per commit

Reports on a district read its folders alone. An update that names few crimes
reads and rewrites only the slices that can hold them.

A build is written by one Spark job. Only after that job has committed (Spark
leaves ``_SUCCESS`` in the build folder) is a commit file created; it maps
every slice folder of the table to the build that holds it, and names the
folders of what its delivery left beside the table (quarantined lines, applied
files, changed counts). It can also name merge entries that wait to be merged
into the builds; readers of the table merge them in. Readers follow the newest commit, so they
never see a half-written build, and a rebuild or a per-district update
replaces the table in one step. Nothing is ever deleted: superseded builds
stay on storage until an operator removes them.

Commit files are written under another name and then renamed without
overwriting, so a stop leaves no half-written commit and two writers racing
for the same version cannot both win. All file-system calls go through the
Hadoop ``FileSystem`` API; the file system must rename atomically, as HDFS and
local disks do.
"""

from __future__ import annotations

import itertools
import json
import time
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise import schemas
from beatwise.operators.latest import (
    OUTCOME_STATE, STREET_STATE, merge_state, state_to_table, stored_entries,
)

PARTITION_COLUMN = "districtName"
# Slices that each district's crimes are dealt over. An update of few crimes reads few of them, so a large
# table that is updated in small steps wants many; each is a folder of its own, so a small one wants one.
SLICES = 1
# Partition of outcome state for ids without a street row yet (see operators.latest).
PENDING_DISTRICT = "/pending"
COMMITS = "_commits"
ENTRIES = f"crime_id string, s {STREET_STATE}, o {OUTCOME_STATE}"


class IncompleteTableError(RuntimeError):
    """The target exists but no build of it was ever completed; rebuild it."""


@dataclass
class Commit:
    version: int
    partitions: dict[str, str]  # folder of a district's slice -> build id holding it
    base: int | None = None  # the version this one updates; None for a full build
    slices: int = 1  # slices per district
    notes: dict[str, str] = field(default_factory=dict)  # what else the commit publishes, by name
    waiting: list[str] = field(default_factory=list)  # folders of merge entries that no build holds yet

    def to_json(self) -> str:
        return json.dumps(vars(self), sort_keys=True)


class _FS:
    """Thin access to the Hadoop FileSystem of a path, from the session's configuration."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm, self._gateway = jvm, spark.sparkContext._gateway
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        self.root = root.rstrip("/")
        self.fs = self._Path(self.root).getFileSystem(conf)

    def path(self, *parts: str):
        return self._Path("/".join([self.root, *parts]))

    def exists(self, *parts: str) -> bool:
        return bool(self.fs.exists(self.path(*parts)))

    def list_names(self, *parts: str) -> list[str]:
        p = self.path(*parts)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def match(self, folder: str, *pattern: str) -> list[str]:
        """Paths below ``folder`` that fit a pattern, relative to it."""
        found = self.fs.globStatus(self.path(folder, *pattern)) or []
        return sorted("/".join(s.getPath().toString().split("/")[-len(pattern):]) for s in found)

    def size(self, path: str) -> int:
        """Bytes below a path."""
        return self.fs.getContentSummary(self._Path(path)).getLength()

    def read_text(self, *parts: str) -> str:
        stream = self.fs.open(self.path(*parts))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, text: str, *parts: str) -> None:
        """Create a new file, whole or not at all; fails if it already exists."""
        *folder, name = parts
        draft, final = self.path(*folder, f".{name}.{uuid.uuid4().hex}"), self.path(*parts)
        out = self.fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        fs = self._jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(fs.Options.Rename, 0)
        fs.FileContext.getFileContext(self.fs.getUri(), self.fs.getConf()).rename(draft, final, options)


def _versions(fs: _FS) -> list[int]:
    return sorted(int(n[:-5]) for n in fs.list_names(COMMITS) if n.endswith(".json") and n[:-5].isdigit())


def latest_commit(spark: SparkSession, root: str) -> Commit | None:
    """The newest commit of the table at ``root``, or None if there is none."""
    return next(commits(spark, root), None)


def _commits(fs: _FS, versions: list[int] | None = None) -> Iterator[Commit]:
    """All commits, newest first; a file that a stop left unreadable counts as absent."""
    for version in reversed(_versions(fs) if versions is None else versions):
        try:
            doc = json.loads(fs.read_text(COMMITS, f"{version:020d}.json"))
            yield Commit(**doc)
        except (ValueError, TypeError):
            continue


def commits(spark: SparkSession, root: str) -> Iterator[Commit]:
    """All commits of the table at ``root``, newest first."""
    return _commits(_FS(spark, root))


def updates(spark: SparkSession, root: str) -> Iterator[Commit]:
    """The commits since the table was last built whole, newest first."""
    return itertools.takewhile(lambda c: c.base is not None, commits(spark, root))


def table_state(spark: SparkSession, root: str) -> str:
    """'complete' (a commit exists), 'incomplete' (the root exists, no commit) or 'absent'."""
    fs = _FS(spark, root)
    if next(_commits(fs), None):
        return "complete"
    return "incomplete" if fs.exists() else "absent"


def new_build_id() -> str:
    """A new build folder name; 'build=<id>' keeps every data path in key=value form."""
    return f"build={time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def slice_of(crime_id: Column, slices: int) -> Column:
    """The slice of its district's crimes that a crime belongs to."""
    return F.pmod(F.xxhash64(crime_id), F.lit(slices)).cast("int")


def write_build(df: DataFrame, root: str, build_id: str, slices: int, kept: DataFrame | None = None) -> list[str]:
    """Write ``df`` as a new build partitioned by district and slice; return the folders of its slices.

    ``kept`` are further rows, read from earlier builds. They stand together by
    folder already and are written as they are read, without a shuffle.

    A ``rebalance`` hint lets adaptive execution split a slice that holds
    a large share of the rows over several tasks while keeping files large.
    """
    path = f"{root.rstrip('/')}/{build_id}"
    own_slice = slice_of(F.col("crimeId"), slices)
    rows = df.withColumn("slice", own_slice).hint("rebalance", PARTITION_COLUMN, "slice")
    if kept is not None:
        rows = rows.unionByName(kept.withColumn("slice", own_slice))
    rows.write.mode("errorifexists").partitionBy(PARTITION_COLUMN, "slice").parquet(path)
    fs = _FS(df.sparkSession, root)
    if not fs.exists(build_id, "_SUCCESS"):
        raise RuntimeError(f"build {path} finished without its _SUCCESS marker")
    return fs.match(build_id, f"{PARTITION_COLUMN}=*", "slice=*")


def folder_district(folder: str) -> str:
    """The district a folder holds ('districtName=a%20b/slice=0' -> 'a b'; the NULL folder -> '')."""
    from urllib.parse import unquote

    value = folder.split("/", 1)[0].split("=", 1)[1]
    return "" if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)


def folder_slice(folder: str) -> int:
    """The slice a folder holds ('districtName=a%20b/slice=3' -> 3)."""
    return int(folder.rsplit("=", 1)[1])


def commit(spark: SparkSession, root: str, partitions: dict[str, str], base: Commit | None = None,
           notes: dict[str, str] | None = None, slices: int = 1, waiting: Collection[str] = ()) -> Commit:
    """Record a new version of the table. Fails if another writer took the version first.

    An update names the commit it is based on, and fails if that is no longer
    the newest one, so no other writer's changes are lost. It keeps that
    one's number of slices.
    """
    fs = _FS(spark, root)
    versions = _versions(fs)
    if base is not None and (newest := next(_commits(fs, versions))).version != base.version:
        raise RuntimeError(f"{root} went from version {base.version} to {newest.version} during an update; repeat it")
    c = Commit((versions[-1] + 1) if versions else 1, dict(sorted(partitions.items())),
               base.version if base else None, base.slices if base else slices, notes or {}, list(waiting))
    fs.create_text(c.to_json(), COMMITS, f"{c.version:020d}.json")
    return c


def _read(spark: SparkSession, root: str, schema, commit_: Commit | None, pending: bool) -> DataFrame:
    c = commit_ or latest_commit(spark, root)
    if c is None:
        raise IncompleteTableError(f"no completed build at {root}")
    base = root.rstrip("/")
    parts = {f: b for f, b in c.partitions.items() if pending or folder_district(f) != PENDING_DISTRICT}
    if not parts:
        return spark.createDataFrame([], schema)
    paths = [f"{base}/{build}/{folder}" for folder, build in sorted(parts.items())]
    df = spark.read.schema(schema).option("basePath", base).parquet(*paths)
    return df.withColumn(PARTITION_COLUMN, F.coalesce(F.col(PARTITION_COLUMN), F.lit("")))


def read_table(spark: SparkSession, root: str, commit_: Commit | None = None) -> DataFrame:
    """The table as of its newest commit (or the given one), in the merged column order.

    Spark stores the district '' as its NULL partition; it comes back as ''.
    """
    c = commit_ or latest_commit(spark, root)
    if c and c.waiting:
        entries = stored_entries(read_stored(spark, root, c)).unionByName(read_waiting(spark, c))
        return state_to_table(merge_state(entries)).select(*schemas.MERGED_COLUMNS)
    return _read(spark, root, schemas.MERGED, c, False).select(*schemas.MERGED_COLUMNS)


def read_waiting(spark: SparkSession, commit_: Commit) -> DataFrame:
    """The merge entries (crime_id, s, o) that the commit's builds don't hold yet."""
    return spark.read.schema(ENTRIES).parquet(*commit_.waiting)


def waiting_share(spark: SparkSession, root: str, commit_: Commit) -> float:
    """How many times as large as the commit's builds its waiting entries are."""
    fs = _FS(spark, root)
    built = sum(fs.size(f"{fs.root}/{build}") for build in set(commit_.partitions.values()))
    return sum(map(fs.size, commit_.waiting)) / max(1, built)


def read_stored(spark: SparkSession, root: str, commit_: Commit | None = None,
                folders: Collection[str] | None = None) -> DataFrame:
    """All stored columns, pending outcome state included: merged columns plus ``_street``, ``_outcome``.

    Only what the builds hold, without waiting entries.
    ``folders`` limits the read to some folders of the commit.
    """
    c = commit_ or latest_commit(spark, root)
    if c and folders is not None:
        c = replace(c, partitions={f: c.partitions[f] for f in folders})
    return _read(spark, root, schemas.STORED, c, True).select(*schemas.STORED.fieldNames())
