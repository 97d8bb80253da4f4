"""Jobs over the landed files: discovery, status, copies and row checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crecer.operators import cleaning, quality
from crecer.plans.common import Run


def discover_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks waiting in the landing folders, ranked by name per folder."""
    files = Run(spark, data_dir, "discover_workbooks").files
    return quality.discover_workbooks(files).select(
        "path", "folder", "file_name", "size_bytes", "name_rank"
    )


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ok or failed, with missing and empty required columns, per workbook."""
    return Run(spark, data_dir, "ingest_status").status


def duplicate_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed workbooks that are byte copies of another one."""
    return quality.duplicate_workbook_files(Run(spark, data_dir, "duplicate_workbook_files").files)


def repeated_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, sheet rows landed more than once verbatim."""
    return quality.repeated_landed_rows(Run(spark, data_dir, "repeated_landed_rows").raw)


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and required column, missing and unparseable values."""
    return quality.column_quality_profile(Run(spark, data_dir, "column_quality_profile").raw)


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, how many distinct landed rows each cleaning stage removed."""
    run = Run(spark, data_dir, "rejection_summary")
    return cleaning.rejection_summary(run.raw, run.status)
