"""Jobs that merge cleaned visits into the stored snowflake.

The batch path merges every landed file at once: one set-based upsert per
table, all eight tables written to a new snapshot and then committed.  The
file-by-file path applies files in arrival order and commits each file's own
rows, recording the file in the commit log, so a stopped load resumes by
skipping committed files and never applies a file twice.  Both paths give
the same tables, since per-file cleaning steps already partition by file and
the latest row per key wins in either.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crecer import config, schemas
from crecer.operators import quality, snowflake
from crecer.operators.ordering import broadcast_if_small
from crecer.plans.common import Run
from crecer.session import new_run_dir
from crecer.sources import workbooks
from crecer.sources.store import SnapshotStore
from crecer.sources.tables import Tables, empty_snowflake


MAX_CHANGES = 30  # commits of changed rows that readers combine before a whole snapshot is written


def publish_batch(
    store: SnapshotStore,
    base: dict[str, DataFrame],
    batch: DataFrame,
    ok_files: DataFrame,
    label: str,
    file_seqs: list[int],
    counts: DataFrame | None = None,
    **side,
) -> None:
    """Apply one small batch to the store's tables (before its first commit: to ``base``).

    Only the rows the batch writes are stored.  The first commit, and each one
    that finds ``MAX_CHANGES`` such commits, writes the whole tables instead.
    ``counts`` are the files' insert and update counts, if known already; ``side``
    goes to ``SnapshotStore.publish``.
    """
    head = store.tables()
    whole = head is None or len(head.changes) >= MAX_CHANGES
    if whole:
        rows = snowflake.merge_snowflake(base if head is None else head.snowflake(), batch)
    else:
        rows = snowflake.batch_tables(batch)
    if counts is None:
        # Counting needs only the stored keys that the batch writes too, so the store is not shuffled.
        written = broadcast_if_small(snowflake.batch_keys(batch, config.MEASUREMENTS).distinct())
        known = _known_measurements(store, base).join(written, config.MEASUREMENT_KEY, "left_semi")
        counts = snowflake.upsert_counts(batch, known, ok_files)
    extra = {"upsert_counts": counts, **side.pop("extra", {})}
    store.publish(rows, label, file_seqs, extra=extra, changes_only=not whole, **side)


def _known_measurements(store: SnapshotStore, base: dict[str, DataFrame]) -> DataFrame:
    """Keys of the measurements that the store (before its first commit: ``base``) holds."""
    head = store.tables()
    return base[config.MEASUREMENTS] if head is None else head.keys(config.MEASUREMENTS)


def _ok_file_seqs(run: Run) -> list[int]:
    rows = run.ok_files().select("file_seq").orderBy("file_seq").collect()
    return [r["file_seq"] for r in rows]


def merge_all(
    run: Run, stored: dict[str, DataFrame], label: str, max_files: int | None = None, facts: DataFrame | None = None
) -> Tables:
    """Merge the landed files that the run's store has not committed yet into
    ``stored`` and publish one snapshot; with no such file nothing changes.

    Only these files are checked and cleaned.  ``max_files`` takes only the first of
    them, in arrival order.  ``facts`` (by file_seq) are kept with each file's counts.
    """
    if run.lasting and facts is None:
        run.skip_committed()
    pending = run.ok_files().select("file_seq").orderBy("file_seq")
    if max_files is not None:
        pending = run.persist(pending.limit(max_files), "chosen_files")
        run.raw = run.raw.join(F.broadcast(pending), F.col(config.FILE_SEQ) == F.col("file_seq"), "left_semi")
    seqs = [r["file_seq"] for r in pending.collect()]
    if not seqs and run.store.latest() is not None:
        return run.store.tables()
    run.rejects  # written before anything is loaded
    files = run.ok_files()
    if max_files is not None:
        files = files.join(F.broadcast(pending), "file_seq", "left_semi")
    merged = snowflake.merge_snowflake(stored, run.batch)
    counts = snowflake.upsert_counts(run.batch, stored[config.MEASUREMENTS], files)
    if run.lasting:  # later loads tell by path and content which workbooks the store has
        known = run.files.select(F.col("file_seq").alias(config.FILE_SEQ), "path", "content_sha256", "sheet_names", "header")
        counts = counts.join(known, config.FILE_SEQ, "left")
    if facts is not None:
        counts = counts.join(facts.withColumnRenamed("file_seq", config.FILE_SEQ), config.FILE_SEQ, "left")
    run.store.publish(merged, label, seqs, extra={"upsert_counts": counts})
    return run.store.tables()


def load_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned visits merged into empty tables; returns the measurement table."""
    run = Run(spark, data_dir, "load_snowflake")
    tables = merge_all(run, empty_snowflake(spark), "load into empty tables")
    return snowflake.fact_output(tables.stored(config.MEASUREMENTS))


def incremental_merge(
    spark: SparkSession, data_dir: str, store: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The landed batch merged into the stored snowflake; returns the measurements.

    Given the path of a ``store``, the load continues from its newest snapshot,
    takes only files it has not committed (the first ``max_files`` of them) and
    publishes there, for reports and later loads to read.
    """
    run = Run(spark, data_dir, "incremental_merge", store=store)
    tables = merge_all(run, run.stored.snowflake(), "merge landed batch", max_files)
    return snowflake.fact_output(tables.stored(config.MEASUREMENTS))


def _merge_one_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return merged_table(Run(spark, data_dir, f"merge_{name}"), name)


def merged_table(run: Run, name: str) -> DataFrame:
    """One stored table with the landed batch merged into it."""
    table_schema = schemas.STORED[name]
    rows = snowflake.BATCH_ROWS[name](run.batch).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in table_schema.fields]
    )
    merged = snowflake.upsert(run.inputs.stored(name), rows, schemas.STORED_KEYS[name])
    return run.persist(merged, name)


def dim_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres upserted with each centre's first row in the latest file holding it."""
    return _merge_one_table(spark, data_dir, config.CENTRES)


def dim_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children upserted with their latest birth date, sex, level and band."""
    return _merge_one_table(spark, data_dir, config.CHILDREN)


def dim_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_one_table(spark, data_dir, config.PROVINCES)


def dim_cantons(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_one_table(spark, data_dir, config.CANTONS)


def dim_parishes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_one_table(spark, data_dir, config.PARISHES)


def dim_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_one_table(spark, data_dir, config.AGE_BANDS)


def dim_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_one_table(spark, data_dir, config.LEVELS)


def fact_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements upserted by (child, diagnosis code, birth date)."""
    merged = _merge_one_table(spark, data_dir, config.MEASUREMENTS)
    return snowflake.fact_output(merged)


def upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ok file, measurements it inserts and updates in the stored table."""
    run = Run(spark, data_dir, "upsert_counts")
    return snowflake.upsert_counts(run.batch, run.inputs.stored(config.MEASUREMENTS), run.ok_files())


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key of the merged measurement table: inserted, updated or unchanged."""
    run = Run(spark, data_dir, "snapshot_diff")
    stored = run.inputs.stored(config.MEASUREMENTS)
    rows = snowflake.measurement_rows(run.batch)
    merged = run.persist(
        snowflake.upsert(stored, rows.select(*stored.columns), config.MEASUREMENT_KEY),
        config.MEASUREMENTS,
    )
    return snowflake.snapshot_diff(stored, merged)


# --- file by file, with commits --------------------------------------------


def load_pending_files(
    run: Run,
    store: SnapshotStore,
    base: dict[str, DataFrame],
    max_files: int | None = None,
) -> int:
    """Apply not-yet-committed ok files one at a time, in arrival order.

    Each file is merged into the newest committed tables (or ``base`` when
    there are none) and committed by itself.  A snapshot whose commit never
    happened is ignored, so a file stopped mid-write is redone.
    ``max_files`` bounds how many files this call applies (None: all).
    What each file inserts and updates is counted for all of them at once, since it
    depends only on the keys stored before and on those of the files that come first.
    Returns the number of files applied.
    """
    committed = {r[config.FILE_SEQ] for r in store.committed_file_seqs().collect()}
    pending = [s for s in _ok_file_seqs(run) if s not in committed]
    if max_files is not None:
        pending = pending[:max_files]
    if not pending:
        return 0
    run.take_files(pending)
    batch = run.batch.where(F.col(config.FILE_SEQ).isin(pending))
    ok_files = run.ok_files().where(F.col("file_seq").isin(pending))
    counts = run.persist(snowflake.upsert_counts(batch, _known_measurements(store, base), ok_files), "upsert_counts")
    for seq in pending:
        file_rows = run.cleaned_by_file.where(F.col(config.FILE_SEQ) == seq)
        own = counts.where(F.col(config.FILE_SEQ) == seq)
        publish_batch(store, base, snowflake.keyable(file_rows), ok_files, f"file {seq}", [seq], counts=own)
    return len(pending)


def file_counts(
    store: SnapshotStore, schema: str = "_file_seq INT, _source_file STRING, inserted BIGINT, updated BIGINT"
) -> DataFrame:
    """Insert and update counts of every committed file, or other columns written with them."""
    loads = store.commits().where(F.size("file_seqs") > 0).select("snapshot").collect()
    if not loads:
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(*[f"{store.root}/{r['snapshot']}/upsert_counts" for r in loads])


def loaded_workbooks(store: SnapshotStore) -> DataFrame:
    """``path, file_seq, content_sha256, sheet_names, header`` of each workbook as the store last loaded it."""
    schema = "_file_seq INT, path STRING, content_sha256 STRING, sheet_names ARRAY<STRING>, header ARRAY<STRING>"
    files = file_counts(store, schema).where("path is not null")
    newest = files.groupBy("path").agg(F.max(F.struct(config.FILE_SEQ, "content_sha256", "sheet_names", "header")).alias("newest"))
    return newest.select("path", "newest.*").withColumnRenamed(config.FILE_SEQ, "file_seq")


def load_files_one_at_a_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files applied one by one in arrival order onto the stored snowflake."""
    run = Run(spark, data_dir, "load_files_one_at_a_time")
    store = run.store
    run.rejects
    load_pending_files(run, store, run.inputs.snowflake())
    head = store.tables()
    tables = head if head is not None else Tables(spark, data_dir)
    return snowflake.fact_output(tables.stored(config.MEASUREMENTS))


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A file-by-file load stopped halfway, then restarted to completion.

    The first run applies half of the files and stops.  The second knows only the
    folders: it opens the store anew, reads its commit log, skips the committed
    files and applies the rest.
    """
    place = f"{new_run_dir(spark, 'resume_after_stop')}/store"
    first = Run(spark, data_dir, "load_until_stop", store=place)
    load_pending_files(first, first.store, first.inputs.snowflake(), max_files=len(_ok_file_seqs(first)) // 2)
    again = Run(spark, data_dir, "resume_after_stop", store=place)
    load_pending_files(again, again.store, again.inputs.snowflake())
    head = again.store.tables()
    tables = head if head is not None else Tables(spark, data_dir)
    return snowflake.fact_output(tables.stored(config.MEASUREMENTS))


def run_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load with a per-file report of rows read, cleaned, rejected,
    inserted and updated; failed files load nothing."""
    return full_load_report(Run(spark, data_dir, "run_full_load"))


def load_from_landing(
    spark: SparkSession,
    landing_root: str,
    stored_dir: str,
    order: DataFrame | None = None,
    store: str | None = None,
) -> DataFrame:
    """Load every workbook under the landing root into the stored snowflake.

    Landing folders are the folders directly under ``landing_root``; deeper
    folders (backups) and other files are catalogued but not loaded.  Each new or
    changed workbook is decoded once, in one task: its digest, sheet names, header and
    rows.  The catalogue, the landed rows and the per-file report are written
    to the run folder; the eight tables to a new snapshot.  Processing order
    is ``order`` (``rel_path`` under the root, ``file_seq``) when given, else
    by folder, then file name; workbooks that ``order`` lacks come last.

    The tables are published in ``store``, where reports and later loads read
    them.  A workbook counts as loaded if the store last loaded its path with the
    same content: it keeps its number and is reported with the counts of that
    load.  New and changed workbooks are numbered after all committed files, in
    processing order, so their rows are the newer ones.
    """
    run = Run(spark, stored_dir, "load_from_landing", store=store)
    root = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", landing_root.rstrip("/"))
    pattern = "^" + re.escape(root) + "/[^/]+$"
    last = run.store.committed_file_seqs().agg(F.max(config.FILE_SEQ)).first()[0]
    loaded = None if last is None else run.persist(loaded_workbooks(run.store), "loaded_before")
    sheets = run.persist(workbooks.read_landing(spark, landing_root, loaded), "sheets")
    files = workbooks.catalogue(spark, landing_root, pattern, sheets, order)
    if loaded is not None:
        files = workbooks.number_after(files, loaded, last)
    files = run.persist(files, "workbook_files")
    landed = workbooks.land_sheet_rows(sheets, files.where(F.col("file_seq").isNotNull()))
    run.raw = run.persist(landed, "visit_rows")
    run.files = files
    run.landing_pattern = pattern
    return full_load_report(run)


FILE_FACTS = ["raw_rows", "deduped_rows", "cleaned_rows", "rejected_rows"]


def file_facts(run: Run) -> DataFrame:
    """Rows of each of the run's files as landed, deduplicated, cleaned and rejected."""
    seq = F.col(config.FILE_SEQ).alias("file_seq")
    visits = run.raw.groupBy(seq, config.CHILD_ID, config.BIRTH_DATE).count()
    counted = [
        quality.distinct_row_keys(run.raw).groupBy(seq),
        visits.groupBy("file_seq"),
        run.cleaned.groupBy(seq),
        run.rejects.groupBy(seq),
    ]
    facts = run.files.select("file_seq").where("file_seq is not null")
    for name, rows in zip(FILE_FACTS, counted, strict=True):
        facts = facts.join(rows.agg(F.count("*").alias(name)), "file_seq", "left")
    return facts


def full_load_report(run: Run) -> DataFrame:
    """Merge the run's landed batch into its stored tables; report per file.

    Files that the store has already are reported as they were loaded then.
    """
    everything = run.files
    if run.lasting:
        run.skip_committed()
    facts = run.persist(file_facts(run), "file_facts")
    merge_all(run, run.stored.snowflake(), "full load", facts=facts)
    changes = file_counts(run.store, "_file_seq INT, inserted BIGINT, updated BIGINT").withColumnRenamed(config.FILE_SEQ, "file_seq")
    report = run.status.select("path", "file_name", "file_seq", "status").join(facts, "file_seq", "left").join(changes, "file_seq", "left")
    if run.lasting:
        schema = ", ".join(["_file_seq INT", *(f"{c} BIGINT" for c in (*FILE_FACTS, "inserted", "updated"))])
        before = file_counts(run.store, schema).withColumnRenamed(config.FILE_SEQ, "file_seq")
        new = run.files.select("path")
        old = everything.where("file_seq is not null").join(new, "path", "left_anti")
        report = report.unionByName(old.select("path", "file_name", "file_seq", F.lit("ok").alias("status")).join(before, "file_seq"))
    ok = F.col("status") == "ok"
    counts = [F.when(ok | F.lit(c == "raw_rows"), F.coalesce(c, F.lit(0))).otherwise(0).cast("bigint").alias(c) for c in (*FILE_FACTS, "inserted", "updated")]
    return report.select("path", "file_name", "status", *counts)
