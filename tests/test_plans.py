"""Physical plans: built-in expressions only, pruned scans, bounded broadcasts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crecer import config
from crecer.operators import cleaning, cohorts, ordering, snowflake
from crecer.plans.common import Run
from crecer.plans.report import report_inputs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def run(spark, sf_small):
    return Run(spark, sf_small, "plans")


def test_cleaning_runs_no_python(run):
    text = plan(cleaning.clean_visits(run.raw, run.status))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert node not in text


def test_cleaning_scan_reads_only_needed_columns(run):
    text = plan(cleaning.clean_visits(run.raw, run.status))
    assert "ReadSchema" in text and "PCTE_ULT_IMC:" not in text


def test_filters_reach_the_scan(run):
    text = plan(run.raw.where(F.col(config.FILE_SEQ) == 100).select(config.CHILD_ID))
    assert "PushedFilters: [IsNotNull(_file_seq), EqualTo(_file_seq,100)]" in text
    assert "ReadSchema: struct<_file_seq:int,PCTE_IDE:string>" in text


def test_latest_per_key_limits_groups_before_the_shuffle(run):
    df = ordering.dedup_keep_last(run.raw)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_small_dimensions_are_broadcast_the_child_table_is_not(run):
    enriched = cohorts.enrich(report_inputs(run))
    optimized = enriched._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("strategy=broadcast") == 5


def test_cohort_table_shuffles_once(run):
    table = cohorts.cohort_table(cohorts.enrich(report_inputs(run)))
    assert plan(table).count("Exchange hashpartitioning(idnivel") == 1


def test_broadcast_needs_a_small_table(spark):
    big = spark.range(10)
    hinted = ordering.broadcast_if_small(big, max_rows=5)
    assert "broadcast" not in hinted._jdf.queryExecution().analyzed().toString()
    small = ordering.broadcast_if_small(big, max_rows=50)
    assert "broadcast" in small._jdf.queryExecution().analyzed().toString()


def test_no_pairwise_joins(run):
    stored = run.inputs.snowflake()
    merged = snowflake.merge_snowflake(stored, run.batch)
    frames = [
        cleaning.clean_visits(run.raw, run.status),
        merged[config.MEASUREMENTS],
        merged[config.CHILDREN],
        snowflake.upsert_counts(run.batch, stored[config.MEASUREMENTS], run.ok_files()),
        cohorts.cohort_table(cohorts.enrich(report_inputs(run))),
    ]
    for df in frames:
        text = plan(df)
        assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_deduplication_shuffles_row_numbers_instead_of_rows(spark):
    """Made-up rows, some landed twice, with numbers on both sides of a bitmap's end."""
    rows = [(f, n, None if n % 5 == 0 else f"c{n % 7}", f"b{n % 3}", f"{f}-{n}") for f in (1, 2) for n in (2, 3, 9, 10, 32_767, 32_768, 32_769, 32_770, 65_536, 65_537)]
    rows += rows[:4] + rows[-3:] * 2
    df = spark.createDataFrame(rows, "_file_seq int, _row_seq long, PCTE_IDE string, PCTE_FEC_NAC string, text string")
    last = {}
    for r in sorted(rows, key=lambda r: r[:2]):
        last[r[0], r[2], r[3]] = r
    kept = ordering.dedup_keep_last(df)
    assert sorted(tuple(r) for r in kept.collect()) == sorted(last.values(), key=lambda r: r[:2])
    assert "bitmap_construct_agg" in kept._jdf.queryExecution().optimizedPlan().toString()


def test_measurements_are_shuffled_without_place_names(run):
    """Places are joined after the children, whose join may shuffle the measurements."""
    enriched = cohorts.enrich(report_inputs(run))
    joins = [line for line in enriched._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in line]
    place, child = ([i for i, line in enumerate(joins) if key in line] for key in ("(in_parish#", "(nino_id#"))
    assert len(place) == len(child) == 1 and place[0] < child[0]  # the outer join comes first
