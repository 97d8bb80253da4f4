"""Landed visit rows to cleaned visits.

The cleaner works per file, in a fixed order that matters: deduplication runs
on the raw keys before any filter, so a child keeps one visit per file even
when that visit is later dropped.  In Spark the file loop disappears: every
per-file step partitions by ``_file_seq`` instead.

Steps, in order: centre identifiers, keep-last deduplication, code suffixes,
birth date, numbers, age band, text normalization, category fill, required
values, severity classification, per-file median imputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crecer import config
from crecer.functions import (
    age_band,
    classify_keywords,
    fill_constant,
    normalize_text,
    parse_date,
    strip_zero_suffix,
    to_number,
    to_whole_long,
)
from crecer.operators.ordering import broadcast_if_small, dedup_keep_last

# Columns of a cleaned visit, in order.
CLEANED_COLUMNS = [*config.LINEAGE, *config.REQUIRED_COLUMNS, config.AGE_BAND, config.LEVEL]


def coerce_centre_identifiers(df: DataFrame) -> DataFrame:
    """Centre id to a 64-bit integer (junk and fractions null); tax id loses '.0'."""
    return df.withColumns(
        {
            config.CENTRE_ID: to_whole_long(config.CENTRE_ID),
            config.CENTRE_TAX_ID: strip_zero_suffix(config.CENTRE_TAX_ID),
        }
    )


def type_visits(df: DataFrame) -> DataFrame:
    """Parse, band, normalize and classify, without dropping any row.

    Adds ``INTERVALO_EDAD`` (null for a null age) and ``NIVEL_CATEGORIZADO``.
    """
    out = df.withColumns({c: strip_zero_suffix(c) for c in config.CODE_COLUMNS})
    out = out.withColumn(config.BIRTH_DATE, parse_date(config.BIRTH_DATE))
    out = out.withColumns({c: to_number(c) for c in config.NUMERIC_COLUMNS})
    out = out.withColumn(config.AGE_BAND, age_band(config.AGE))
    out = out.withColumns({c: normalize_text(c) for c in config.TEXT_COLUMNS})
    out = out.withColumns({c: fill_constant(c) for c in config.CATEGORY_COLUMNS})
    return out.withColumn(config.LEVEL, classify_keywords(config.DIAGNOSIS_TEXT))


def missing_key() -> F.Column:
    return F.col(config.CHILD_ID).isNull() | F.col(config.BIRTH_DATE).isNull()


def missing_measure() -> F.Column:
    return F.col(config.WEIGHT).isNull() | F.col(config.HEIGHT).isNull()


def unclassified() -> F.Column:
    return F.col(config.LEVEL) == F.lit(config.UNCLASSIFIED)


def clean_before_imputation(raw: DataFrame) -> DataFrame:
    """Cleaned visits of the given landed rows, measurements not yet filled."""
    deduped = dedup_keep_last(coerce_centre_identifiers(raw))
    typed = type_visits(deduped)
    kept = typed.where(~missing_key() & ~missing_measure() & ~unclassified())
    return kept.select(*CLEANED_COLUMNS)


MEDIAN_OF = {
    config.AGE: "median_age",
    config.WEIGHT: "median_weight",
    config.HEIGHT: "median_height",
    config.ZSCORE: "median_z",
}


def file_medians(pre: DataFrame, columns: Sequence[str] = tuple(MEDIAN_OF)) -> DataFrame:
    """Exact per-file medians of age, weight, height and z-score, or some of them.

    ``median`` keeps one count per distinct value of the file and combines
    partial results map-side, so a large file is not gathered in one task.
    Null when the file has no value in that column.
    """
    return pre.groupBy(config.FILE_SEQ).agg(
        F.max(config.SOURCE_FILE).alias(config.SOURCE_FILE),
        *[F.median(c).alias(MEDIAN_OF[c]) for c in columns],
    )


def approx_file_medians(pre: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-file medians from a quantile sketch: one pass, bounded memory.

    ``percentile_approx`` returns an actual value of the column whose rank is
    within ``n / accuracy`` of the middle.
    """
    def q(c: str) -> F.Column:
        return F.percentile_approx(c, 0.5, accuracy).cast("double")

    return pre.groupBy(config.FILE_SEQ).agg(
        F.max(config.SOURCE_FILE).alias(config.SOURCE_FILE),
        q(config.AGE).alias("median_age"),
        q(config.WEIGHT).alias("median_weight"),
        q(config.HEIGHT).alias("median_height"),
        q(config.ZSCORE).alias("median_z"),
    )


def impute_medians(pre: DataFrame, medians: DataFrame) -> DataFrame:
    """Fill missing measurements with their file's median; the band stays as it was.

    Measurements that ``medians`` lacks stay as they are.  The medians table has one row per file; the join is left to adaptive
    execution, which broadcasts it once its real size is known.
    """
    joined = pre.join(medians.drop(config.SOURCE_FILE), config.FILE_SEQ, "left")
    filled = joined.withColumns(
        {c: F.coalesce(F.col(c), F.col(med)) for c, med in MEDIAN_OF.items() if med in medians.columns}
    )
    return filled.select(*CLEANED_COLUMNS)


def imputed_values(pre: DataFrame, medians: DataFrame) -> DataFrame:
    """One row per missing measurement that imputation fills, with its value."""
    m = medians.select(config.FILE_SEQ, *MEDIAN_OF.values())
    joined = pre.join(m, config.FILE_SEQ)
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(c).alias("value"),
                    F.col(med).alias("imputed"),
                )
                for c, med in MEDIAN_OF.items()
            ]
        )
    ).alias("cell")
    return (
        joined.select(config.FILE_SEQ, config.ROW_SEQ, cells)
        .where(F.col("cell.value").isNull() & F.col("cell.imputed").isNotNull())
        .select(
            config.FILE_SEQ,
            config.ROW_SEQ,
            F.col("cell.column_name").alias("column_name"),
            F.col("cell.imputed").alias("imputed"),
        )
    )


def only_ok_files(raw: DataFrame, status: DataFrame) -> DataFrame:
    """Landed rows of the files whose status is ok."""
    ok = status.where(F.col("status") == "ok").select(F.col("file_seq").alias(config.FILE_SEQ))
    return raw.join(broadcast_if_small(ok), config.FILE_SEQ, "left_semi")


def clean_visits(raw: DataFrame, status: DataFrame, stage=None) -> DataFrame:
    """Cleaned visits of every file with status ok.

    ``status`` is the persisted per-file status table (one row per workbook);
    it is broadcast after its row count is checked.  The rows before
    imputation feed both the medians and the fill; ``stage(df, name)``, when
    given, writes them once and returns the written table, so the parsing and
    normalization are not computed twice.  Only ages and z-scores can be missing
    here, since visits without a weight or a height are dropped before.
    """
    pre = clean_before_imputation(only_ok_files(raw, status))
    if stage is not None:
        pre = stage(pre, "clean_before_imputation")
    medians = file_medians(pre, [config.AGE, config.ZSCORE])
    if stage is not None:  # one row per file, so that the visits need no shuffle to meet it
        medians = broadcast_if_small(stage(medians, "file_medians"))
    return impute_medians(pre, medians)


def rejection_summary(raw: DataFrame, status: DataFrame) -> DataFrame:
    """Rows of each file by the first cleaning stage that removes them.

    Stages: failed_file, duplicate, missing_key, missing_measure, unclassified,
    rejected (not keyable by the store), else loaded; those without rows are
    omitted.  Distinct rows are counted by their (file, sheet row) key.  The
    duplicates are what a file has beyond the rows its deduplication keeps, so
    only per-file counts are joined.
    """
    ok = status.where(F.col("status") == "ok").select(
        F.col("file_seq").alias(config.FILE_SEQ), F.lit(True).alias("_ok")
    )
    landed = (
        raw.groupBy(config.FILE_SEQ, config.ROW_SEQ)
        .agg(F.max(config.SOURCE_FILE).alias(config.SOURCE_FILE))
        .groupBy(config.FILE_SEQ)
        .agg(F.max(config.SOURCE_FILE).alias(config.SOURCE_FILE), F.count("*").alias("_landed"))
    )
    stage = (
        F.when(missing_key(), "missing_key")
        .when(missing_measure(), "missing_measure")
        .when(unclassified(), "unclassified")
        .when(
            F.col(config.AGE_BAND).isNull()
            | F.col(config.CENTRE_ID).isNull()
            | F.col(config.PARISH_CODE).isNull(),
            "rejected",
        )
        .otherwise("loaded")
    )
    later = ["missing_key", "missing_measure", "unclassified", "rejected", "loaded"]
    kept = (
        type_visits(dedup_keep_last(coerce_centre_identifiers(only_ok_files(raw, status))))
        .select(config.FILE_SEQ, stage.alias("_stage"))
        .groupBy(config.FILE_SEQ)
        .agg(F.count("*").alias("_kept"), *[F.count_if(F.col("_stage") == s).alias(s) for s in later])
    )
    duplicates = F.col("_landed") - F.coalesce("_kept", F.lit(0))
    counts = {
        "failed_file": F.when(F.col("_ok").isNull(), F.col("_landed")),
        "duplicate": F.when(F.col("_ok"), duplicates),
        **{s: F.col(s) for s in later},
    }
    cells = F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), n.alias("rows")) for s, n in counts.items()]))
    return (
        landed.join(ok, config.FILE_SEQ, "left")
        .join(kept, config.FILE_SEQ, "left")
        .select(config.FILE_SEQ, config.SOURCE_FILE, cells.alias("cell"))
        .select(config.FILE_SEQ, config.SOURCE_FILE, "cell.stage", F.col("cell.rows").cast("bigint").alias("rows"))
        .where("rows > 0")
    )
