"""Jobs of the cohort report over a stored snowflake.

Every job reads the tables of the folder or, given the path of a ``store`` that
load jobs publish to, its newest committed snapshot.

The cohort table is written once (overwriting ``mediciones_agrupadas`` in the
run folder) and the report's summaries read the written table; summaries on
their own come from cohort counts, without building the lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crecer import config
from crecer.operators import audits, cohorts
from crecer.plans import load
from crecer.plans.common import Run
from crecer.session import new_run_dir


def report_inputs(run: Run) -> dict[str, DataFrame]:
    """The seven tables the report joins, as it declares them."""
    names = [n for n in config.SNOWFLAKE_TABLES if n != config.CENTRES]
    return {n: run.stored.declared(n) for n in names}


def _enriched(spark: SparkSession, data_dir: str, job: str, store: str | None) -> DataFrame:
    return cohorts.enrich(report_inputs(Run(spark, data_dir, job, store=store)))


def write_cohort_table(run: Run) -> DataFrame:
    """Build the cohort table, overwrite it in the run folder, read it back."""
    path = run.path(config.COHORT_TABLE)
    cohorts.cohort_table(cohorts.enrich(report_inputs(run))).write.mode("overwrite").parquet(path)
    return run.spark.read.parquet(path)


def _counted(spark: SparkSession, data_dir: str, job: str, store: str | None) -> DataFrame:
    return cohorts.cohort_counts(_enriched(spark, data_dir, job, store))


def enrich_measurements(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every stored measurement with place, child, band and level attached."""
    return _enriched(spark, data_dir, "enrich_measurements", store)


def cohort_report(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Cohort table written, plus its summaries written beside it."""
    run = Run(spark, data_dir, "cohort_report", store=store)
    table = write_cohort_table(run)
    first = table.orderBy(*[F.col(c).asc_nulls_last() for c in config.COHORT_KEYS]).limit(3)
    summaries = {
        "cohort_count": cohorts.cohort_count(table),
        "avg_cohort_size": cohorts.avg_cohort_size(cohorts.cohort_sizes(table)),
        "cohorts_by_level": cohorts.cohorts_by_level(table),
        "cohorts_by_sex": cohorts.cohorts_by_sex(table),
        "cohort_preview": first,
    }
    for name, df in summaries.items():
        df.write.mode("overwrite").parquet(run.path(f"summaries/{name}"))
    return table


def report_after_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts of everything that two separately started loads have published.

    The loads and the report know only the folder of the landed files and that
    of the store: the second load continues where the first one ended.
    """
    store = f"{new_run_dir(spark, 'report_after_runs')}/store"
    files = Run(spark, data_dir, "count_files").ok_files().count()
    load.incremental_merge(spark, data_dir, store, max_files=files // 2)
    load.incremental_merge(spark, data_dir, store)
    return cohort_report(spark, data_dir, store)


def cohort_counts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Distinct children and measurements per cohort, without the lists."""
    return cohorts.cohort_counts(_enriched(spark, data_dir, "cohort_counts", store))


def approx_cohort_children(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Estimated distinct children per cohort, exact measurement counts."""
    return cohorts.approx_cohort_counts(_enriched(spark, data_dir, "approx_cohort_children", store))


def cohort_count(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return cohorts.cohort_count(_counted(spark, data_dir, "cohort_count", store))


def avg_cohort_size(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return cohorts.avg_cohort_size(_counted(spark, data_dir, "avg_cohort_size", store))


def cohorts_by_level(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return cohorts.cohorts_by_level(_counted(spark, data_dir, "cohorts_by_level", store))


def cohorts_by_sex(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return cohorts.cohorts_by_sex(_counted(spark, data_dir, "cohorts_by_sex", store))


def top_levels(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    table = _counted(spark, data_dir, "top_levels", store)
    return cohorts.top_levels(cohorts.cohorts_by_level(table))


def ranked_sexes(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    table = _counted(spark, data_dir, "ranked_sexes", store)
    return cohorts.ranked_sexes(cohorts.cohorts_by_sex(table))


def cohort_preview(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return cohorts.cohort_preview(_enriched(spark, data_dir, "cohort_preview", store))


def flatten_cohort_details(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return cohorts.flatten_details(_enriched(spark, data_dir, "flatten_cohort_details", store))


def multi_cohort_children(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return cohorts.multi_cohort_children(_enriched(spark, data_dir, "multi_cohort_children", store))


def age_band_disagreement(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return cohorts.age_band_disagreement(_enriched(spark, data_dir, "age_band_disagreement", store))


def level_counts_by_province(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return cohorts.level_counts_by_province(_enriched(spark, data_dir, "level_counts_by_province", store))


def measurements_per_centre(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    run = Run(spark, data_dir, "measurements_per_centre", store=store)
    return cohorts.measurements_per_centre(
        run.stored.stored(config.MEASUREMENTS), run.stored.stored(config.CENTRES)
    )


def orphan_dimension_keys(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    run = Run(spark, data_dir, "orphan_dimension_keys", store=store)
    return audits.orphan_dimension_keys(run.stored.snowflake())


def report_inputs_conformance(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Declared report fields against what the stored tables hold."""
    run = Run(spark, data_dir, "report_inputs_conformance", store=store)
    fields = {
        name: run.stored.read(name).columns
        for name in config.SNOWFLAKE_TABLES
        if name != config.CENTRES
    }
    rows = audits.report_inputs_conformance(fields)
    return spark.createDataFrame(
        rows, "table_name STRING, field STRING, status STRING, stored_field STRING"
    ).select("table_name", "field", "status", F.col("stored_field"))
