"""Versioned tables on plain Parquet.

Without a table-format connector, a table is a folder holding immutable
snapshot folders and a commit log:

    <root>/data/_commit=<version>-<id>/   Parquet files written by one commit
    <root>/_log/<version>.json            one JSON record: operation, time, files, rows

A commit first writes its data folder with a Spark job, then creates its log
record.  The log record is the commit point: a write that fails before it
leaves nothing visible, and a version's record is created only if absent, so
two writers cannot both commit version n.  Readers
follow the log, so every committed version stays readable (time travel),
an overwrite never deletes the files another reader is using, and a reader
never sees a half-written table.  Merges are computed as DataFrames over the
current version and committed as a new snapshot.

All snapshot folders share the ``data`` root, so one scan can read the folders
of a version together; a table may also be partitioned by columns (inside
each snapshot folder), and filters on those columns prune whole folders.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.plans.fs import create_text, list_names, make_folder, move, path_exists, read_text

def _utc(text: str) -> dt.datetime:
    """A commit record's time; records without a zone are in UTC."""
    time = dt.datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


HISTORY_SCHEMA = "version bigint, operation string, row_count bigint, committed_at timestamp"


@dataclass(frozen=True)
class Commit:
    version: int
    operation: str
    committed_at: dt.datetime
    paths: list
    rows_written: int
    table_rows: int
    schema: T.StructType
    params: dict
    partition_by: tuple = ()


@dataclass(frozen=True)
class Staged:
    """Rows written for a table that no version shows yet."""

    path: str
    rows: int
    schema: T.StructType
    partition_by: tuple = ()


@dataclass(frozen=True)
class Refusal:
    """Staged rows that were kept out of the table, and why."""

    staged: Staged
    reason: str
    params: dict


class VersionMissing(LookupError):
    """The requested version was never committed."""


class VersionedTable:
    """A table of immutable Parquet snapshots addressed through a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[int, Commit] = {}

    # -- log ----------------------------------------------------------------
    def _log_folder(self) -> str:
        return f"{self.root}/_log"

    def _record_path(self, version: int) -> str:
        return f"{self._log_folder()}/{version:020d}.json"

    def commits(self) -> list[Commit]:
        """All commits in version order (an empty list for a new table)."""
        versions = sorted(int(n.split(".")[0]) for n in list_names(self.spark, self._log_folder())
                          if n.endswith(".json") and n.split(".")[0].isdigit())
        for v in versions:
            if v not in self._known:
                self._known[v] = self._parse(read_text(self.spark, self._record_path(v)))
        return [self._known[v] for v in versions]

    @staticmethod
    def _parse(text: str) -> Commit:
        r = json.loads(text)
        return Commit(r["version"], r["operation"], _utc(r["committed_at"]),
                      list(r["paths"]), r["rows_written"], r["table_rows"],
                      T.StructType.fromJson(r["schema"]), r.get("params") or {},
                      tuple(r.get("partition_by") or ()))

    def latest(self) -> Commit | None:
        commits = self.commits()
        return commits[-1] if commits else None

    def exists(self) -> bool:
        return self.latest() is not None

    def commit_at(self, version: int) -> Commit:
        for c in self.commits():
            if c.version == version:
                return c
        raise VersionMissing(f"{self.root} has no version {version}")

    # -- read ---------------------------------------------------------------
    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (latest when None)."""
        commit = self.latest() if version is None else self.commit_at(version)
        if commit is None:
            raise VersionMissing(f"{self.root} has no committed version")
        return self._read_commit(commit)

    def _read_commit(self, commit: Commit) -> DataFrame:
        if not commit.paths:
            return self.spark.createDataFrame([], commit.schema)
        return (self.spark.read.option("basePath", f"{self.root}/data").schema(commit.schema)
                .parquet(*commit.paths).select(*commit.schema.names))

    def rows_written_by(self, version: int) -> DataFrame:
        """Only the rows one commit wrote (for an append, the added rows)."""
        commit = self.commit_at(version)
        return (self.spark.read.option("basePath", f"{self.root}/data").schema(commit.schema)
                .parquet(commit.paths[-1]).select(*commit.schema.names))

    def history(self) -> DataFrame:
        """One row per commit: version, operation, row_count, committed_at."""
        rows = [(c.version, c.operation, c.table_rows, c.committed_at) for c in self.commits()]
        return self.spark.createDataFrame(rows, HISTORY_SCHEMA).orderBy("version")

    # -- write --------------------------------------------------------------
    def _write_data(self, df: DataFrame, version: int, sort_within: list[str] | None = None,
                    partition_by: tuple = ()) -> tuple[str, int]:
        path = f"{self.root}/data/_commit={version:06d}-{uuid.uuid4().hex[:8]}"
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path, int(obs.get["rows"])

    def _commit(self, version: int, operation: str, paths: list[str], rows_written: int,
                table_rows: int, schema: T.StructType, params: dict | None,
                partition_by: tuple = ()) -> Commit:
        now = dt.datetime.now(dt.timezone.utc)
        if version - 1 in self._known:  # clocks of different writers may differ
            now = max(now, self._known[version - 1].committed_at)
        record = {"version": version, "operation": operation, "committed_at": now.isoformat(),
                  "paths": paths, "rows_written": rows_written, "table_rows": table_rows,
                  "schema": json.loads(schema.json()),
                  "params": json.loads(json.dumps(params or {}, default=str)),
                  "partition_by": list(partition_by)}
        create_text(self.spark, self._record_path(version), json.dumps(record, ensure_ascii=False))
        commit = Commit(version, operation, now, paths, rows_written, table_rows, schema,
                        record["params"], tuple(partition_by))
        self._known[version] = commit
        return commit

    def _next_version(self, current: Commit | None) -> int:
        return 0 if current is None else current.version + 1

    def overwrite(self, df: DataFrame, operation: str = "overwrite", params: dict | None = None,
                  sort_within: list[str] | None = None, replace_schema: bool = False,
                  partition_by: list[str] | None = None) -> Commit:
        """Commit ``df`` as the whole new content of the table.

        The columns must match the current schema unless ``replace_schema`` is
        set.  ``partition_by`` defaults to the table's current partitioning.
        """
        return self.publish(self.stage(df, sort_within, replace_schema, partition_by), operation, params)

    def stage(self, df: DataFrame, sort_within: list[str] | None = None, replace_schema: bool = False,
              partition_by: list[str] | None = None) -> Staged:
        """Write ``df`` where readers don't see it, to be checked and then published or refused."""
        current = self.latest()
        parts = tuple(partition_by) if partition_by is not None else \
            (current.partition_by if current is not None else ())
        if not replace_schema and current is not None:
            if [f.name for f in current.schema] != df.columns:
                raise ValueError(f"schema differs from {self.root}: {df.columns}")
        path, rows = self._write_data(df, self._next_version(current), sort_within, parts)
        return Staged(path, rows, df.schema, parts)

    def read_staged(self, staged: Staged) -> DataFrame:
        return (self.spark.read.option("basePath", f"{self.root}/data").schema(staged.schema)
                .parquet(staged.path).select(*staged.schema.names))

    def publish(self, staged: Staged, operation: str, params: dict | None = None) -> Commit:
        """Make staged rows the whole new content of the table, without writing them again."""
        return self._commit(self._next_version(self.latest()), operation, [staged.path], staged.rows, staged.rows,
                            staged.schema, params, staged.partition_by)

    def refuse(self, staged: Staged, reason: str, params: dict | None = None) -> None:
        """Keep staged rows out of the table, and record them for inspection."""
        record = {"path": staged.path, "rows": staged.rows, "schema": json.loads(staged.schema.json()),
                  "partition_by": list(staged.partition_by), "reason": reason,
                  "params": json.loads(json.dumps(params or {}, default=str))}
        name = staged.path.rsplit("=", 1)[-1]
        create_text(self.spark, f"{self.root}/_refused/{name}.json", json.dumps(record, ensure_ascii=False))

    def refused(self) -> list[Refusal]:
        """Everything that was refused, in the order of the versions it was meant for."""
        found = []
        for name in sorted(list_names(self.spark, f"{self.root}/_refused")):
            if name.endswith(".json"):
                r = json.loads(read_text(self.spark, f"{self.root}/_refused/{name}"))
                staged = Staged(r["path"], r["rows"], T.StructType.fromJson(r["schema"]), tuple(r["partition_by"]))
                found.append(Refusal(staged, r["reason"], r["params"]))
        return found

    def append(self, df: DataFrame, params: dict | None = None,
               partition_by: list[str] | None = None) -> Commit:
        """Commit ``df`` as extra rows; columns are matched by name."""
        current = self.latest()
        if current is None:
            return self.overwrite(df, operation="append", params=params, partition_by=partition_by)
        aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in current.schema])
        version = current.version + 1
        path, rows = self._write_data(aligned, version, None, current.partition_by)
        return self._commit(version, "append", current.paths + [path], rows,
                            current.table_rows + rows, current.schema, params, current.partition_by)

    def replace_partitions(self, df: DataFrame, column: str, keep, replaced_rows: int,
                           operation: str, params: dict | None = None) -> Commit:
        """Commit a version that keeps the files of the partitions of ``column`` whose
        folder value passes ``keep`` (a value or a predicate on the value text) and
        replaces all other partitions with ``df``.

        Only ``df`` is written; kept partitions' files are referenced again.
        ``replaced_rows`` is the number of stored rows that ``df`` replaces.
        """
        current = self.latest()
        if current is None or column not in current.partition_by:
            raise ValueError(f"{self.root} is not partitioned by {column}")
        keeps = keep if callable(keep) else (lambda value: value == keep)
        prefix = f"{column}="
        kept = []
        for path in current.paths:
            leaf = path.rsplit("/", 1)[-1]
            if leaf.startswith(prefix):
                if keeps(leaf[len(prefix):]):
                    kept.append(path)
            else:
                kept += [f"{path}/{name}" for name in sorted(list_names(self.spark, path))
                         if name.startswith(prefix) and keeps(name[len(prefix):])]
        aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in current.schema])
        version = current.version + 1
        path, rows = self._write_data(aligned, version, None, current.partition_by)
        return self._commit(version, operation, kept + [path], rows,
                            current.table_rows - replaced_rows + rows, current.schema, params,
                            current.partition_by)

    def replace(self, df: DataFrame, operation: str, params: dict | None = None) -> Commit:
        """Commit the result of an update or merge computed over the current version."""
        return self.overwrite(df, operation=operation, params=params)

    def rewrite_history(self, keep: Callable[[DataFrame], DataFrame], aside: str) -> int:
        """Take the rows that ``keep`` leaves out from every version, refused rows included.

        Returns how many stored rows went.  Files that held one are replaced; the old
        ones are moved to the folder ``aside``, and so is what failed writes left.
        Version numbers stay, and the row counts in the history remain those of the
        time.  A last commit records the new count.  If nothing has to go, nothing
        changes.  Run it again after an interruption; no one may write meanwhile.
        """
        data, writing, token = f"{self.root}/data", f"{self.root}/_writing", uuid.uuid4().hex[:12]
        for left in list_names(self.spark, writing):  # by an interrupted run
            name, complete = left.split("~")[0], path_exists(self.spark, f"{writing}/{left}/_SUCCESS")
            missing = not path_exists(self.spark, f"{data}/{name}")
            move(self.spark, f"{writing}/{left}", f"{data}/{name}" if missing and complete else f"{aside}/{left}")
        stored = {self._folder_of(c.paths[-1]): (c.schema, c.partition_by) for c in self.commits() if c.paths}
        stored |= {self._folder_of(r.staged.path): (r.staged.schema, r.staged.partition_by) for r in self.refused()}
        gone = 0
        for name in list_names(self.spark, data):
            if name not in stored:
                move(self.spark, f"{data}/{name}", f"{aside}/{name}")
                continue
            schema, partition_by = stored[name]
            rows = self.read_staged(Staged(f"{data}/{name}", 0, schema, partition_by))
            before, kept = rows.count(), keep(rows)
            left = kept.count()
            if left < before:
                written = f"{writing}/{name}~{token}"
                kept.write.mode("errorifexists").partitionBy(*partition_by).parquet(written)
                move(self.spark, f"{data}/{name}", f"{aside}/{name}")
                move(self.spark, written, f"{data}/{name}")
                gone += before - left
        for path in {path for commit in self.commits() for path in commit.paths}:
            make_folder(self.spark, path)  # a partition that has lost all its rows
        if gone:
            latest = self.latest()
            self._commit(latest.version + 1, "erase", latest.paths, 0, self.read().count(), latest.schema,
                         latest.params, latest.partition_by)
        return gone

    def _folder_of(self, path: str) -> str:
        """The name of the folder of one write that ``path`` is, or is a partition of."""
        return path.removeprefix(f"{self.root}/data/").split("/")[0]
