"""A folder of snowflake snapshots with a commit log.

Parquet has no ``MERGE``, and overwriting a table the same plan reads destroys
it.  So every merge writes into a new snapshot folder and only then appends one
row to the commit log, an append-only Parquet table.  A snapshot whose commit
row was never written (a stopped or failed run) is invisible, and the previous
ones stay intact.  The commit row also records which landed files the snapshot
applied, which is what a restarted load reads to skip committed files.

A snapshot is either whole, with all rows of the eight tables, or holds only the
rows that one batch changed.  Readers lay the changes committed since the last
whole snapshot over it: per key, the newest row counts.  So a small batch costs
what it changes, not what the store holds.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from crecer import config, schemas
from crecer.operators.ordering import latest_per_key
from crecer.operators.snowflake import upsert
from crecer.sources.tables import Tables

COMMIT_SCHEMA = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("snapshot", StringType(), False),
        StructField("label", StringType(), True),
        StructField("file_seqs", ArrayType(IntegerType()), True),
        StructField("committed_at", TimestampType(), True),
        StructField("changes_only", BooleanType(), True),
    ]
)

_COMMIT = "_commit"  # number of the commit that wrote a changed row


class StoredTables(Tables):
    """The tables of a whole snapshot with the changes committed after it."""

    def __init__(self, spark: SparkSession, snapshot: str, changes: list[str]):
        super().__init__(spark, snapshot, suffix="", typed=True)
        self.changes = changes

    def _changed(self, name: str) -> DataFrame:
        schema = StructType([*schemas.STORED[name].fields, StructField(_COMMIT, LongType())])
        return self.spark.read.schema(schema).parquet(*[f"{c}/{name}" for c in self.changes])

    def read(self, name: str) -> DataFrame:
        """The table as it stands: of each changed key, the row written last."""
        whole = super().read(name)
        if not self.changes or name not in schemas.STORED:
            return whole
        keys, changed = schemas.STORED_KEYS[name], self._changed(name)
        return upsert(whole, latest_per_key(changed, keys, [_COMMIT]).drop(_COMMIT), keys, changed)

    def keys(self, name: str) -> DataFrame:
        """The keys the table holds, some of them more than once."""
        keys = schemas.STORED_KEYS[name]
        whole = super().read(name).select(*keys)
        return whole.unionAll(self._changed(name).select(*keys)) if self.changes else whole


class SnapshotStore:
    """Snapshots of the eight stored tables under ``root``.

    One writer at a time per store: the store reads the commit log once and
    then keeps track of what it commits itself.  A new store object (a
    restarted load) reads the log again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commit_log = f"{self.root}/_commits"
        self._current: list[tuple[int, str]] | None = None

    def commits(self) -> DataFrame:
        """All commit rows; empty when nothing was committed yet."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_log)
        except Exception as exc:  # the log folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def current(self) -> list[tuple[int, str]]:
        """(seq, snapshot folder) of the last whole snapshot, then of the changes since."""
        if self._current is None:
            log = self.commits().select("seq", "snapshot", F.coalesce("changes_only", F.lit(False)).alias("changes_only"))
            whole = log.where(~F.col("changes_only")).orderBy(F.desc("seq")).first()
            since = [] if whole is None else log.where(F.col("seq") >= whole["seq"]).orderBy("seq").collect()
            self._current = [(r["seq"], r["snapshot"]) for r in since]
        return self._current

    def latest(self) -> tuple[int, str] | None:
        """(seq, snapshot folder) of the newest commit, or None."""
        return self.current()[-1] if self.current() else None

    def committed_file_seqs(self) -> DataFrame:
        """One row per landed file some committed snapshot applied."""
        return (
            self.commits()
            .select(F.explode_outer("file_seqs").alias(config.FILE_SEQ))
            .where(F.col(config.FILE_SEQ).isNotNull())
            .distinct()
        )

    def tables(self) -> StoredTables | None:
        """The tables as last committed, or None before the first commit."""
        return self._tables([snapshot for _, snapshot in self.current()])

    def _tables(self, snapshots: list[str]) -> StoredTables | None:
        folders = [f"{self.root}/{s}" for s in snapshots]
        return StoredTables(self.spark, folders[0], folders[1:]) if folders else None

    def new_snapshot_dir(self) -> str:
        """Name of a folder for a snapshot about to be written."""
        return f"snapshot-{self._next_seq():08d}-{uuid.uuid4().hex[:8]}"

    def _next_seq(self) -> int:
        head = self.latest()
        return 1 if head is None else head[0] + 1

    def write_all(self, snapshot: str, frames: dict[str, DataFrame], threads: int = 8) -> None:
        """Write several tables of one snapshot as concurrent Spark jobs.

        The small dimension writes would otherwise run one after another,
        each leaving most of the cluster idle.
        """
        with ThreadPoolExecutor(max_workers=max(1, min(threads, len(frames)))) as pool:
            futures = [pool.submit(self.write, snapshot, n, df) for n, df in frames.items()]
            for f in futures:
                f.result()

    def write(self, snapshot: str, name: str, df: DataFrame) -> DataFrame:
        """Write one table of a snapshot and return it read back."""
        path = f"{self.root}/{snapshot}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self, snapshot: str, label: str, file_seqs: list[int], changes_only: bool = False) -> int:
        """Publish a fully written snapshot; returns its sequence number."""
        seq = self._next_seq()
        row = (seq, snapshot, label, [int(s) for s in file_seqs], dt.datetime.now(dt.timezone.utc), changes_only)
        (
            self.spark.createDataFrame([row], COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .parquet(self.commit_log)
        )
        self._current = [*(self.current() if changes_only else []), (seq, snapshot)]
        return seq

    def publish(
        self,
        frames: dict[str, DataFrame],
        label: str,
        file_seqs: list[int],
        extra: dict[str, DataFrame] | None = None,
        after_write=None,
        changes_only: bool = False,
        snapshot: str | None = None,
    ) -> str:
        """Write all tables of a new snapshot, then commit it.

        ``frames`` must hold the eight snowflake tables, whole or, with
        ``changes_only``, one row for each key that changed; ``extra`` holds side
        tables (rejects, counts) written into the same snapshot folder.
        ``after_write(snapshot, tables)`` runs once every table is written and
        before the commit, to derive more tables from the new state.  ``snapshot``
        names a folder from ``new_snapshot_dir`` that already holds side tables.
        """
        missing = [n for n in config.SNOWFLAKE_TABLES if n not in frames]
        if missing:
            raise ValueError(f"snapshot lacks tables: {missing}")
        snapshot = snapshot or self.new_snapshot_dir()
        if changes_only:
            frames = {n: df.withColumn(_COMMIT, F.lit(self._next_seq()).cast("long")) for n, df in frames.items()}
        self.write_all(snapshot, {**frames, **(extra or {})})
        if after_write is not None:
            before = [s for _, s in self.current()] if changes_only else []
            after_write(snapshot, self._tables([*before, snapshot]))
        self.commit(snapshot, label, file_seqs, changes_only)
        return snapshot
