"""Laws the load and the report must keep, checked on the smallest tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from crecer import config
from crecer.operators import cleaning, cohorts, snowflake
from crecer.plans import ingest, load, report
from crecer.plans.common import Run


@pytest.fixture(scope="module")
def run(spark, sf_small):
    return Run(spark, sf_small, "properties")


def test_merging_a_batch_twice_changes_nothing(run):
    stored = run.inputs.snowflake()
    once = snowflake.merge_snowflake(stored, run.batch)
    twice = snowflake.merge_snowflake(once, run.batch)
    for name in config.SNOWFLAKE_TABLES:
        assert rows_of_spark(once[name]) == rows_of_spark(twice[name]), name


def test_second_load_inserts_nothing(run):
    stored = run.inputs.snowflake()
    once = snowflake.merge_snowflake(stored, run.batch)
    counts = snowflake.upsert_counts(run.batch, once[config.MEASUREMENTS], run.ok_files())
    assert sum(r["inserted"] for r in counts.collect()) == 0


def test_inserts_equal_growth(run):
    """Inserts add rows; an update that meets k stored copies of its key removes k - 1."""
    stored = run.inputs.snowflake()
    merged = snowflake.merge_snowflake(stored, run.batch)
    counts = snowflake.upsert_counts(run.batch, stored[config.MEASUREMENTS], run.ok_files()).collect()
    growth = merged[config.MEASUREMENTS].count() - stored[config.MEASUREMENTS].count()
    keys = snowflake.measurement_rows(run.batch).select(*config.MEASUREMENT_KEY)
    copies = stored[config.MEASUREMENTS].groupBy(*config.MEASUREMENT_KEY).count().join(keys, config.MEASUREMENT_KEY)
    collapsed = copies.agg(F.sum(F.col("count") - 1)).first()[0] or 0
    assert sum(r["inserted"] for r in counts) == growth + collapsed
    assert sum(r["inserted"] + r["updated"] for r in counts) == run.batch.count()


def test_one_file_at_a_time_equals_all_at_once(spark, sf_small):
    assert rows_of_spark(load.load_files_one_at_a_time(spark, sf_small)) == rows_of_spark(
        load.incremental_merge(spark, sf_small)
    )


def test_resume_equals_uninterrupted(spark, sf_small):
    assert rows_of_spark(load.resume_after_stop(spark, sf_small)) == rows_of_spark(
        load.incremental_merge(spark, sf_small)
    )


def test_cleaning_does_not_depend_on_partitioning(run):
    a = cleaning.clean_visits(run.raw.repartition(1), run.status)
    b = cleaning.clean_visits(run.raw.repartition(13, F.rand(7)), run.status)
    assert rows_of_spark(a) == rows_of_spark(b)


def test_cohort_lists_cover_every_measurement(spark, sf_small):
    table = report.cohort_report(spark, sf_small)
    facts = Run(spark, sf_small, "facts").inputs.read(config.MEASUREMENTS).count()
    sizes = table.select(F.size("MEDICIONES_DETALLE").alias("n"), "total_ninos_unicos").collect()
    assert sum(r["n"] for r in sizes) == facts
    assert all(r["total_ninos_unicos"] <= r["n"] for r in sizes)


def test_cohort_counts_agree_with_lists(spark, sf_small):
    table = report.cohort_report(spark, sf_small)
    counts = report.cohort_counts(spark, sf_small)
    lists = table.select(*config.COHORT_KEYS, "total_ninos_unicos", F.size("MEDICIONES_DETALLE").cast("bigint"))
    assert rows_of_spark(lists) == rows_of_spark(counts)


def test_lists_are_sorted_nulls_first(spark):
    rows = [("a", None), ("a", 2.0), ("b", 1.0), ("a", 1.0)]
    df = spark.createDataFrame(
        [(n, None, w, 1.0, "E", 1, 0.0) for n, w in rows],
        "nino_id string, fecha date, peso double, talla double, diagnostico_id string, edad_meses int, imc_z double",
    )
    for k in config.COHORT_KEYS:
        df = df.withColumn(k, F.lit(None).cast("string"))
    got = cohorts.cohort_table(df).first()
    assert [(d["nino_id"], d["peso"]) for d in got["MEDICIONES_DETALLE"]] == [
        ("a", None), ("a", 1.0), ("a", 2.0), ("b", 1.0)
    ]
    assert got["total_ninos_unicos"] == 2


def test_approximate_counts_within_bound(spark, sf_small):
    exact = {tuple(r[:14]): r["total_ninos_unicos"] for r in report.cohort_counts(spark, sf_small).collect()}
    approx = {tuple(r[:14]): r["approx_children"] for r in report.approx_cohort_children(spark, sf_small).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(2, 0.05 * n)


def test_approximate_medians_within_rank_bound(run):
    pre = cleaning.clean_before_imputation(cleaning.only_ok_files(run.raw, run.status))
    approx = {r[config.FILE_SEQ]: r for r in cleaning.approx_file_medians(pre).collect()}
    for col, name in [(config.AGE, "median_age"), (config.WEIGHT, "median_weight")]:
        values = {}
        for r in pre.select(config.FILE_SEQ, col).collect():
            if r[1] is not None:
                values.setdefault(r[0], []).append(r[1])
        for seq, vals in values.items():
            vals.sort()
            n = len(vals)
            got = approx[seq][name]
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - n / 2) for rk in ranks) <= max(1, 0.01 * n)


def test_rejection_stages_cover_distinct_rows(spark, sf_small, run):
    stages = ingest.rejection_summary(spark, sf_small)
    per_file = Counter()
    for r in stages.collect():
        per_file[r[config.FILE_SEQ]] += r["rows"]
    distinct = Counter(r[0] for r in run.raw.distinct().select(config.FILE_SEQ).collect())
    assert per_file == distinct


def test_upsert_matches_a_plain_model(spark):
    import random

    # Small made-up tables with repeated and null keys.
    rng = random.Random(7)
    keys = [None, "a", "b", "c"]
    stored = [(rng.choice(keys), rng.choice([None, 1, 2]), i) for i in range(12)]
    batch = {}
    for _ in range(6):
        k = (rng.choice(keys), rng.choice([None, 1, 2]))
        batch[k] = (k[0], k[1], 100 + len(batch))
    schema = "k1 string, k2 int, v int"
    got = snowflake.upsert(
        spark.createDataFrame(stored, schema), spark.createDataFrame(list(batch.values()), schema), ["k1", "k2"]
    )
    want = [r for r in stored if (r[0], r[1]) not in batch] + list(batch.values())
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)
    again = snowflake.upsert(got, spark.createDataFrame(list(batch.values()), schema), ["k1", "k2"])
    assert Counter(tuple(r) for r in again.collect()) == Counter(want)
