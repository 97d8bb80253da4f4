"""Landed visit files as a stream, merged into the snowflake per micro-batch.

Workbook rows land as one Parquet file per workbook in a landing folder.  The
file source reads whole files, oldest first, so every micro-batch holds whole
workbooks in arrival order.  Each micro-batch is checked (file status),
cleaned once (per-file steps see only their file) and merged into the newest
tables; only the rows it changes are written, and committed with the files it
applied.

Restarts are exactly-once at the table level: Spark's checkpoint replays an
unfinished micro-batch, and the sink skips files the commit log already
holds, so a batch that committed just before a stop is not applied twice,
while one that stopped mid-write (never committed) is redone.

A second stream keeps per-file value counts as streaming state and writes
each micro-batch's updated file statuses under its batch id; of each file the
newest status counts, so the output of a replayed batch does no harm.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crecer import config, schemas
from crecer.operators import cleaning, cohorts, quality, snowflake
from crecer.plans.load import publish_batch
from crecer.sources.store import SnapshotStore
from crecer.sources.tables import Tables


def visit_file_stream(spark: SparkSession, landing_glob: str, files_per_batch: int = 1) -> DataFrame:
    """Landed visit rows as a stream of whole files, oldest first."""
    return (
        spark.readStream.schema(schemas.RAW_VISITS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_glob)
    )


class SnowflakeMergeSink:
    """``foreachBatch`` sink: check, clean and merge each micro-batch's files.

    ``files`` is the workbook catalogue (headers), ``base`` the stored tables
    before the stream started, ``store`` the snapshot folder.  Each snapshot also
    holds the status of its files, their cleaned visits and the rejects; with
    ``with_cohort_counts``, the cohort counts after it too.
    """

    def __init__(
        self,
        files: DataFrame,
        base: dict[str, DataFrame],
        store: SnapshotStore,
        with_cohort_counts: bool = False,
    ):
        self.files = files
        self.base = base
        self.store = store
        self.with_cohort_counts = with_cohort_counts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The batch isn't cached: each step reads from its files only the columns that it needs.
        seqs = {r[config.FILE_SEQ] for r in batch.select(config.FILE_SEQ).distinct().collect()}
        applied = self.store.committed_file_seqs().where(F.col(config.FILE_SEQ).isin(list(seqs)))
        done = {r[config.FILE_SEQ] for r in applied.collect()}
        todo = sorted(seqs - done)
        if not todo:
            return
        rows = batch.where(F.col(config.FILE_SEQ).isin(todo))
        catalogue = self.files.where(F.col("file_seq").isin(todo))
        snapshot = self.store.new_snapshot_dir()
        status = self.store.write(snapshot, "ingest_status", quality.ingest_status(catalogue, rows))

        def stage(df: DataFrame, name: str) -> DataFrame:
            return self.store.write(snapshot, name, df)

        cleaned = stage(cleaning.clean_visits(rows, status, stage), "clean_visits")
        publish_batch(
            self.store, self.base, snowflake.keyable(cleaned), status.where(F.col("status") == "ok"),
            f"stream batch {batch_id}", todo,
            extra={"rejects": snowflake.reject_rows(cleaned)},
            after_write=self._write_cohort_counts if self.with_cohort_counts else None,
            snapshot=snapshot,
        )

    def _write_cohort_counts(self, snapshot: str, tables: Tables) -> None:
        names = [n for n in config.SNOWFLAKE_TABLES if n != config.CENTRES]
        enriched = cohorts.enrich({n: tables.declared(n) for n in names})
        self.store.write(snapshot, "cohort_counts", cohorts.cohort_counts(enriched))


def run_snowflake_stream(
    spark: SparkSession,
    landing_glob: str,
    files: DataFrame,
    base: dict[str, DataFrame],
    store_root: str,
    checkpoint: str,
    with_cohort_counts: bool = False,
    files_per_batch: int = 1,
) -> SnapshotStore:
    """Merge every landed file now available, then stop (``availableNow``)."""
    store = SnapshotStore(spark, store_root)
    sink = SnowflakeMergeSink(files, base, store, with_cohort_counts)
    query = (
        visit_file_stream(spark, landing_glob, files_per_batch)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def latest_measurements(store: SnapshotStore, fallback: Tables) -> DataFrame:
    """The measurement table of the newest snapshot, in the loader's columns."""
    tables = store.tables() or fallback
    return snowflake.fact_output(tables.stored(config.MEASUREMENTS))


def latest_cohort_counts(store: SnapshotStore) -> DataFrame | None:
    head = store.latest()
    if head is None:
        return None
    return store.spark.read.parquet(f"{store.root}/{head[1]}/cohort_counts")


# --- file status as a stateful stream ----------------------------------------

_PARTITIONS = "spark.sql.shuffle.partitions"


class FileStatusSink:
    """``foreachBatch`` sink writing the status of the files a batch updated."""

    def __init__(self, files: DataFrame, out_root: str):
        self.files = files
        self.out_root = out_root

    def __call__(self, counts: DataFrame, batch_id: int) -> None:
        status = quality.status_from_counts(self.files, counts, how="inner")
        status.write.parquet(f"{self.out_root}/batch={batch_id}/attempt={uuid.uuid4().hex}")


def run_file_status_stream(
    spark: SparkSession,
    landing_glob: str,
    files: DataFrame,
    out_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Per-file value counts as streaming state; statuses written per batch.

    The state has one row per workbook, so it is kept in no more partitions than tasks can
    run at once.  A query keeps the number of partitions that is set when it first starts.
    """
    checked = [c for c in config.REQUIRED_COLUMNS if c != config.CENTRE_TAX_ID]
    counts = quality.file_value_counts(visit_file_stream(spark, landing_glob, files_per_batch), checked)
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(FileStatusSink(files, out_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    partitions = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, min(int(partitions), spark.sparkContext.defaultParallelism))
    try:
        query = writer.start()
    finally:
        spark.conf.set(_PARTITIONS, partitions)
    query.awaitTermination()


def current_file_status(spark: SparkSession, out_root: str) -> DataFrame:
    """Each file's status from the newest batch that reported it."""
    written = spark.read.parquet(out_root)
    w = Window.partitionBy("path").orderBy(F.col("batch").desc())
    return (
        written.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("path", "file_name", "file_seq", "status", "missing_columns", "empty_columns")
    )
