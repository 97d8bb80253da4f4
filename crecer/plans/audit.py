"""Audit jobs over the landed batch and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crecer import config
from crecer.operators import audits
from crecer.plans.common import Run


def child_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.child_history(Run(spark, data_dir, "child_history").unfilled)


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Run(spark, data_dir, "level_changes")
    return audits.level_changes(run.batch, run.inputs.stored(config.CHILDREN))


def centre_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.centre_attribute_conflicts(Run(spark, data_dir, "centre_attribute_conflicts").unfilled)


def parish_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.parish_code_conflicts(Run(spark, data_dir, "parish_code_conflicts").unfilled)


def child_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Run(spark, data_dir, "child_id_variants")
    return audits.child_id_variants(run.raw, run.inputs.stored(config.CHILDREN))


def measurement_key_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.measurement_key_overrides(Run(spark, data_dir, "measurement_key_overrides").batch)


def levels_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.levels_by_file(Run(spark, data_dir, "levels_by_file").unfilled)


def category_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.category_by_level(Run(spark, data_dir, "category_by_level").unfilled)


def rejected_by_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.rejected_by_centre(Run(spark, data_dir, "rejected_by_centre").unfilled)


def centre_level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.centre_level_trend(Run(spark, data_dir, "centre_level_trend").unfilled)
