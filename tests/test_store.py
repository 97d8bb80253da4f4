"""Snapshots become visible only when committed; a stopped load resumes."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from compare import rows_of_spark
from crecer import config
from crecer.operators import snowflake
from crecer.plans import load, report
from crecer.plans.common import Run
from crecer.sources.store import SnapshotStore


def test_uncommitted_snapshot_is_invisible(spark, sf_small):
    run = Run(spark, sf_small, "store-visibility")
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert store.latest() is None and store.tables() is None
    merged = snowflake.merge_snowflake(run.inputs.snowflake(), run.batch)
    first = store.publish(merged, "first", [1])
    # A second snapshot written but never committed, as after a stop.
    orphan = store.new_snapshot_dir()
    store.write(orphan, config.PROVINCES, merged[config.PROVINCES])
    assert store.latest()[1] == first
    assert os.path.isdir(os.path.join(store.root, orphan))


def test_stop_mid_file_then_resume(spark, sf_small):
    run = Run(spark, sf_small, "store-resume")
    store = SnapshotStore(spark, run.path("store"))
    base = run.inputs.snowflake()
    applied = load.load_pending_files(run, store, base, max_files=2)
    assert applied == 2
    # The third file stops after writing part of its snapshot.
    head = store.tables()
    partial = store.new_snapshot_dir()
    store.write(partial, config.MEASUREMENTS, head.read(config.MEASUREMENTS).limit(1))
    rest = load.load_pending_files(run, store, base)
    committed = sorted(r[config.FILE_SEQ] for r in store.committed_file_seqs().collect())
    ok = sorted(r["file_seq"] for r in run.ok_files().collect())
    assert committed == ok and rest == len(ok) - 2
    final = snowflake.fact_output(store.tables().stored(config.MEASUREMENTS))
    assert rows_of_spark(final) == rows_of_spark(load.incremental_merge(spark, sf_small))
    counts = {r["_file_seq"]: (r["inserted"], r["updated"]) for r in load.file_counts(store).collect()}
    whole = snowflake.upsert_counts(run.batch, base[config.MEASUREMENTS], run.ok_files())
    assert counts == {r["_file_seq"]: (r["inserted"], r["updated"]) for r in whole.collect()}


def test_reports_and_later_loads_continue_from_the_store(spark, sf_small, tmp_path):
    """Two loads that share only a folder publish what one load of all files does."""
    place = str(tmp_path / "store")
    load.incremental_merge(spark, sf_small, place, max_files=5)
    half = report.cohort_count(spark, sf_small, place).first()[0]
    in_two = rows_of_spark(load.incremental_merge(spark, sf_small, place))
    assert in_two == rows_of_spark(load.incremental_merge(spark, sf_small))
    assert report.cohort_count(spark, sf_small, place).first()[0] > half
    commits = SnapshotStore(spark, place).commits().count()
    load.incremental_merge(spark, sf_small, place)  # no new files: nothing changes
    assert SnapshotStore(spark, place).commits().count() == commits == 2


def test_counting_cohorts_builds_no_lists(spark, sf_small):
    for job in (report.cohort_count, report.avg_cohort_size, report.cohorts_by_level, report.top_levels, report.ranked_sexes):
        assert "collect_list" not in job(spark, sf_small)._jdf.queryExecution().toString()


def test_a_later_file_stores_only_its_own_rows(spark, sf_small):
    """Past a store's first commit, a file costs what it changes, and readers see everything."""
    run = Run(spark, sf_small, "store-changes")
    base = run.inputs.snowflake()
    load.load_pending_files(run, run.store, base, max_files=3)
    (_, whole), *later = run.store.current()
    assert len(later) == 2
    files = [r[0] for r in run.ok_files().orderBy("file_seq").select("file_seq").limit(3).collect()]
    for (_, snapshot), seq in zip(later, files[1:], strict=True):
        rows = snowflake.batch_tables(run.batch.where(F.col(config.FILE_SEQ) == seq))
        for name in config.SNOWFLAKE_TABLES:
            assert spark.read.parquet(f"{run.store.root}/{snapshot}/{name}").count() == rows[name].count()
    merged = snowflake.merge_snowflake(base, run.batch.where(F.col(config.FILE_SEQ).isin(files)))
    again = SnapshotStore(spark, run.store.root).tables()  # as a new process reads it
    for name in config.SNOWFLAKE_TABLES:
        assert rows_of_spark(again.stored(name)) == rows_of_spark(merged[name]), name


def test_many_small_commits_are_folded_into_whole_tables(spark, sf_small, monkeypatch):
    monkeypatch.setattr(load, "MAX_CHANGES", 1)
    run = Run(spark, sf_small, "store-fold")
    load.load_pending_files(run, run.store, run.inputs.snowflake(), max_files=4)
    kinds = [r["changes_only"] for r in run.store.commits().orderBy("seq").collect()]
    assert kinds == [False, True, False, True]
    assert len(run.store.current()) == 2


def test_a_stopped_load_cleans_only_the_files_it_takes(spark, sf_small):
    run = load.Run(spark, sf_small, "first_file")
    assert load.load_pending_files(run, run.store, run.inputs.snowflake(), max_files=1) == 1
    committed = {r[0] for r in run.store.committed_file_seqs().collect()}
    assert {r[0] for r in run.cleaned.select("_file_seq").distinct().collect()} == committed


def test_files_are_counted_in_one_pass(spark, sf_small, monkeypatch):
    """The keys of the store are read once for all files of a load, not once for each."""
    calls, count = [], snowflake.upsert_counts
    monkeypatch.setattr(snowflake, "upsert_counts", lambda *args: calls.append(1) or count(*args))
    run = Run(spark, sf_small, "store-counts")
    assert load.load_pending_files(run, run.store, run.inputs.snowflake(), max_files=2) == 2
    assert len(calls) == 1 and load.file_counts(run.store).count() == 2
