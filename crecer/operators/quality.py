"""File-level checks: which workbooks exist, which are fit to load, and why not.

A bad workbook is reported and the others still load.  Checks run per file
with one aggregation over all landed rows (partial aggregation keeps a huge
file from landing in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crecer import config
from crecer.functions import parse_date, to_number, to_whole_long
from crecer.functions.text import trim_spaces


def discover_workbooks(files: DataFrame, folder_pattern: str = config.LANDING_FOLDER_PATTERN) -> DataFrame:
    """Workbooks directly in a landing folder whose name ends in .xlsx (any case).

    Deeper subfolders (backups) and other extensions are skipped; office lock
    files match the name rule and are kept, to fail later as unreadable.
    ``name_rank`` is the default processing order: by file name, per folder.
    """
    found = files.where(
        F.col("folder").rlike(folder_pattern)
        & F.lower(F.col("file_name")).endswith(config.WORKBOOK_SUFFIX)
    )
    w = Window.partitionBy("folder").orderBy(F.col("file_name").asc())
    return found.withColumn("name_rank", F.row_number().over(w).cast("int"))


def _trimmed_header() -> F.Column:
    return F.transform(F.col("header"), trim_spaces)


def _present_value(name: str) -> F.Column:
    """The landed value as the emptiness check sees it.

    The centre id only counts when it is an integral number, since the cleaner
    turns anything else into null.
    """
    if name == config.CENTRE_ID:
        return to_whole_long(F.col(name))
    return F.col(name)


def file_value_counts(visits: DataFrame, columns=None) -> DataFrame:
    """Per landed file, the number of present values in each required column."""
    columns = config.REQUIRED_COLUMNS if columns is None else columns
    return visits.groupBy(config.FILE_SEQ).agg(
        *[F.count(_present_value(c)).alias(f"n_{c}") for c in columns]
    )


def distinct_row_keys(visits: DataFrame, *extra: str) -> DataFrame:
    """One row per distinct landed row, as its lineage key plus ``extra`` columns.

    Landed rows with the same (file, sheet row) are copies, so counting
    distinct keys counts distinct rows while shuffling only the key columns.
    """
    return visits.select(config.FILE_SEQ, config.ROW_SEQ, *extra).dropDuplicates(
        [config.FILE_SEQ, config.ROW_SEQ]
    )


def ingest_status(
    files: DataFrame, visits: DataFrame, folder_pattern: str = config.LANDING_FOLDER_PATTERN
) -> DataFrame:
    """Status of every discovered workbook: ok, or failed with the reasons.

    ``missing_columns``: required names absent from the trimmed header (case
    matters).  ``empty_columns``: required columns in the header whose landed
    values are all null in the file (the tax id is exempt).  An unreadable
    file (null header) fails with both lists empty.
    """
    checked = [c for c in config.REQUIRED_COLUMNS if c != config.CENTRE_TAX_ID]
    counts = file_value_counts(visits, checked)
    return status_from_counts(files, counts, how="left", folder_pattern=folder_pattern)


def status_from_counts(
    files: DataFrame,
    counts: DataFrame,
    how: str = "left",
    folder_pattern: str = config.LANDING_FOLDER_PATTERN,
) -> DataFrame:
    """File status from per-file present-value counts (``file_value_counts``).

    ``how="left"`` keeps every discovered file (a file without landed rows
    has all its header columns empty); ``how="inner"`` keeps only files that
    have counts, as a stream does for the files it has seen.
    """
    required = F.array(*[F.lit(c) for c in config.REQUIRED_COLUMNS])
    checked = [c for c in config.REQUIRED_COLUMNS if c != config.CENTRE_TAX_ID]
    header = _trimmed_header()
    found = discover_workbooks(files, folder_pattern).select("path", "file_name", "file_seq", "header")
    joined = found.join(counts, found["file_seq"] == counts[config.FILE_SEQ], how)
    present_counts = F.array(
        *[
            F.struct(F.lit(c).alias("name"), F.coalesce(F.col(f"n_{c}"), F.lit(0)).alias("n"))
            for c in checked
        ]
    )
    none = F.array().cast("array<string>")
    missing = F.when(F.col("header").isNull(), none).otherwise(
        F.array_sort(F.array_except(required, header))
    )
    empty = F.when(F.col("header").isNull(), none).otherwise(
        F.array_sort(
            F.transform(
                F.filter(present_counts, lambda x: (x["n"] == 0) & F.array_contains(header, x["name"])),
                lambda x: x["name"],
            )
        )
    )
    out = joined.select(
        "path",
        "file_name",
        F.col("file_seq").cast("int").alias("file_seq"),
        missing.alias("missing_columns"),
        empty.alias("empty_columns"),
        F.col("header").isNull().alias("_unreadable"),
    )
    status = F.when(
        F.col("_unreadable") | (F.size("missing_columns") > 0) | (F.size("empty_columns") > 0),
        F.lit("failed"),
    ).otherwise(F.lit("ok"))
    return out.select(
        "path", "file_name", "file_seq", status.alias("status"), "missing_columns", "empty_columns"
    )


def duplicate_workbook_files(files: DataFrame) -> DataFrame:
    """Landed workbooks that are byte copies of another landed workbook.

    Files with the same content digest form a group; ``first_path`` is the
    group's file with the lowest ``file_seq``.
    """
    landed = files.where(F.col("file_seq").isNotNull())
    groups = landed.groupBy("content_sha256").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("file_seq", "path"))["path"].alias("first_path"),
    ).where(F.col("copies") >= 2)
    return landed.join(groups, "content_sha256").select(
        "path",
        "content_sha256",
        F.col("file_seq").cast("int").alias("file_seq"),
        "first_path",
        (F.col("path") == F.col("first_path")).alias("is_first"),
        F.col("copies").cast("bigint").alias("copies"),
    )


def repeated_landed_rows(visits: DataFrame) -> DataFrame:
    """Per file, sheet rows landed more than once, and the extra copies."""
    per_row = visits.groupBy(config.FILE_SEQ, config.ROW_SEQ).agg(
        F.count("*").alias("copies"), F.max(config.SOURCE_FILE).alias(config.SOURCE_FILE)
    )
    return (
        per_row.where(F.col("copies") >= 2)
        .groupBy(config.FILE_SEQ)
        .agg(
            F.max(config.SOURCE_FILE).alias(config.SOURCE_FILE),
            F.count("*").alias("repeated_rows"),
            F.sum(F.col("copies") - 1).alias("extra_copies"),
        )
        .select(
            config.FILE_SEQ,
            config.SOURCE_FILE,
            F.col("repeated_rows").cast("bigint"),
            F.col("extra_copies").cast("bigint"),
        )
    )


def _invalid(name: str) -> F.Column | None:
    raw = F.col(name)
    if name == config.BIRTH_DATE:
        return raw.isNotNull() & parse_date(raw).isNull()
    if name in config.NUMERIC_COLUMNS:
        return raw.isNotNull() & to_number(raw).isNull()
    if name == config.CENTRE_ID:
        return raw.isNotNull() & to_whole_long(raw).isNull()
    return None


def column_quality_profile(visits: DataFrame) -> DataFrame:
    """Per file and required column: distinct rows, nulls, and unparseable values.

    Identical landed rows count once.  Each row is reduced to one 48-bit mask
    (a null bit and an invalid bit per required column) and deduplicated by
    its (file, sheet row) key, so the shuffle carries three numbers per row
    rather than the row's texts.  Only columns with a parser (birth date, the
    four measurements, centre id) can be invalid.
    """
    mask = F.lit(0).cast("long")
    for i, c in enumerate(config.REQUIRED_COLUMNS):
        mask = mask.bitwiseOR(F.when(F.col(c).isNull(), F.lit(1 << (2 * i))).otherwise(F.lit(0)).cast("long"))
        bad = _invalid(c)
        if bad is not None:
            mask = mask.bitwiseOR(F.when(bad, F.lit(1 << (2 * i + 1))).otherwise(F.lit(0)).cast("long"))
    per_row = visits.groupBy(config.FILE_SEQ, config.ROW_SEQ).agg(F.max(mask).alias("mask"))

    def bit(b: int) -> F.Column:
        return F.sum(F.shiftrightunsigned("mask", b).bitwiseAND(F.lit(1)))

    aggs = [F.count("*").alias("rows")]
    for i, c in enumerate(config.REQUIRED_COLUMNS):
        aggs += [bit(2 * i).alias(f"nulls__{c}"), bit(2 * i + 1).alias(f"invalid__{c}")]
    per_file = per_row.groupBy(config.FILE_SEQ).agg(*aggs)
    names = visits.groupBy(config.FILE_SEQ).agg(F.max(config.SOURCE_FILE).alias(config.SOURCE_FILE))
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"nulls__{c}").cast("bigint").alias("nulls"),
                    F.col(f"invalid__{c}").cast("bigint").alias("invalid"),
                )
                for c in config.REQUIRED_COLUMNS
            ]
        )
    ).alias("p")
    return (
        per_file.join(names, config.FILE_SEQ)
        .select(config.FILE_SEQ, config.SOURCE_FILE, "rows", stacked)
        .select(
            config.FILE_SEQ,
            config.SOURCE_FILE,
            F.col("p.column_name").alias("column_name"),
            F.col("rows").cast("bigint").alias("rows"),
            F.col("p.nulls").alias("nulls"),
            F.col("p.invalid").alias("invalid"),
        )
    )
