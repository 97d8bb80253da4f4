"""Audits that explain what the latest-row-wins load hides.

Each one is a grouping over cleaned visits, the batch or the stored tables:
children across files, conflicting centre and parish attributes, id texts
that differ only by spreadsheet artefacts, keys overwritten by later files,
references to missing dimension rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crecer import config, schemas
from crecer.functions import prefix_key, strip_zero_suffix
from crecer.functions.text import trim_spaces
from crecer.operators.ordering import latest_per_key
from crecer.operators.quality import distinct_row_keys
from crecer.operators.snowflake import reject_rows


def _sorted_distinct(c: str) -> F.Column:
    """Distinct non-null values, sorted ascending (``collect_set`` skips nulls)."""
    return F.array_sort(F.collect_set(c))


def child_history(cleaned: DataFrame) -> DataFrame:
    """Per child id: visits, files, birth dates, levels and the latest level.

    The latest row is picked with a max over (file, row, level) structs, an
    aggregate that combines partial results map-side.
    """
    latest = F.max(F.struct(config.FILE_SEQ, config.ROW_SEQ, config.LEVEL))
    return cleaned.groupBy(config.CHILD_ID).agg(
        F.count("*").cast("bigint").alias("visits"),
        F.size(F.collect_set(config.FILE_SEQ)).cast("bigint").alias("files"),
        F.size(F.collect_set(config.BIRTH_DATE)).cast("bigint").alias("birth_dates"),
        _sorted_distinct(config.LEVEL).alias("levels"),
        latest[config.LEVEL].alias("latest_level"),
        latest[config.FILE_SEQ].cast("int").alias("latest_file_seq"),
    )


def level_changes(batch: DataFrame, children: DataFrame) -> DataFrame:
    """Stored children whose level the batch's latest row changes."""
    new = latest_per_key(batch, [config.CHILD_ID]).select(
        F.col(config.CHILD_ID).alias("nino_id"), prefix_key(config.LEVEL).alias("new_idnivel")
    )
    stored = children.select(F.col("_id").alias("nino_id"), F.col("idnivel").alias("stored_idnivel"))
    return (
        new.join(stored, "nino_id")
        .where(~F.col("stored_idnivel").eqNullSafe(F.col("new_idnivel")))
        .select("nino_id", "stored_idnivel", "new_idnivel")
    )


def centre_attribute_conflicts(cleaned: DataFrame) -> DataFrame:
    """Centres whose name, tax id, type or parish vary between rows."""
    attrs = ["ENT_NOM", config.CENTRE_TAX_ID, "ENT_SIM_TIP_EST", "ENT_DES_TIP_EST", config.PARISH_CODE]
    rows = cleaned.where(F.col(config.CENTRE_ID).isNotNull())
    variants = rows.select(config.CENTRE_ID, *attrs).distinct()
    per_centre = variants.groupBy(config.CENTRE_ID).agg(
        F.count("*").cast("bigint").alias("variants"), _sorted_distinct("ENT_NOM").alias("names")
    ).where(F.col("variants") > 1)
    files = rows.groupBy(config.CENTRE_ID).agg(
        F.count_distinct(config.FILE_SEQ).cast("bigint").alias("files")
    )
    return per_centre.join(files, config.CENTRE_ID).select(
        config.CENTRE_ID, "variants", "names", "files"
    )


def parish_code_conflicts(cleaned: DataFrame) -> DataFrame:
    """Parish codes that arrive with more than one name or canton."""
    variants = (
        cleaned.where(F.col(config.PARISH_CODE).isNotNull())
        .select(config.PARISH_CODE, "ENT_DES_PARR", config.CANTON_CODE)
        .distinct()
    )
    return (
        variants.groupBy(config.PARISH_CODE)
        .agg(
            F.count("*").cast("bigint").alias("variants"),
            _sorted_distinct("ENT_DES_PARR").alias("names"),
            _sorted_distinct(config.CANTON_CODE).alias("cantons"),
        )
        .where(F.col("variants") >= 2)
    )


def canonical_child_id(c: F.Column | str) -> F.Column:
    """Id text without padding or a '.0' tail, left-padded to 10 digits."""
    text = strip_zero_suffix(trim_spaces(c))
    return F.when(
        text.rlike(r"^\d+$") & (F.length(text) < 10), F.lpad(text, 10, "0")
    ).otherwise(text)


def child_id_variants(visits: DataFrame, children: DataFrame) -> DataFrame:
    """Canonical child ids reached from two or more distinct id texts.

    Counts are pre-aggregated per id text before grouping by canonical id,
    so a hot child never gathers its raw rows in one task.
    """
    visit_ids = (
        distinct_row_keys(visits, config.CHILD_ID)
        .where(F.col(config.CHILD_ID).isNotNull())
        .groupBy(F.col(config.CHILD_ID).alias("id"))
        .agg(F.count("*").alias("n"))
    )
    stored_ids = (
        children.where(F.col("_id").isNotNull()).groupBy(F.col("_id").alias("id")).agg(F.count("*").alias("n"))
    )
    per_text = visit_ids.unionByName(stored_ids).groupBy("id").agg(F.sum("n").alias("n"))
    return (
        per_text.groupBy(canonical_child_id("id").alias("canonical"))
        .agg(
            F.array_sort(F.collect_list("id")).alias("variants"),
            F.sum("n").cast("bigint").alias("rows"),
        )
        .where(F.size("variants") >= 2)
    )


def measurement_key_overrides(batch: DataFrame) -> DataFrame:
    """Measurement keys written by two or more files, and the surviving row."""
    key = [config.CHILD_ID, config.DIAGNOSIS_CODE, config.BIRTH_DATE]
    last = F.max(F.struct(config.FILE_SEQ, config.ROW_SEQ))
    return (
        batch.groupBy(*key)
        .agg(
            F.count_distinct(config.FILE_SEQ).cast("bigint").alias("files"),
            last[config.FILE_SEQ].cast("int").alias("winning_file_seq"),
            last[config.ROW_SEQ].cast("bigint").alias("winning_row_seq"),
        )
        .where(F.col("files") >= 2)
        .select(
            F.col(config.CHILD_ID).alias("nino_id"),
            F.col(config.DIAGNOSIS_CODE).alias("diagnostico_id"),
            F.col(config.BIRTH_DATE).alias("fecha"),
            "files",
            "winning_file_seq",
            "winning_row_seq",
        )
    )


def levels_by_file(cleaned: DataFrame) -> DataFrame:
    """Distinct children and visits per file and severity level."""
    per_child = cleaned.groupBy(config.FILE_SEQ, config.LEVEL, config.CHILD_ID).agg(
        F.count("*").alias("n"), F.max(config.SOURCE_FILE).alias(config.SOURCE_FILE)
    )
    return per_child.groupBy(config.FILE_SEQ, config.LEVEL).agg(
        F.max(config.SOURCE_FILE).alias(config.SOURCE_FILE),
        F.count(config.CHILD_ID).cast("bigint").alias("children"),
        F.sum("n").cast("bigint").alias("visits"),
    ).select(config.FILE_SEQ, config.SOURCE_FILE, config.LEVEL, "children", "visits")


def category_by_level(cleaned: DataFrame) -> DataFrame:
    """Per file, anthropometric category label against severity level.

    One row per (file, category column, label, level) with visits and
    distinct children: where the recorded category and the diagnosis-derived
    level disagree (a 'normal' label on a SEVERA diagnosis) is worth a look.
    """
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category"))
                  for c in config.CATEGORY_COLUMNS])
    ).alias("cell")
    stacked = cleaned.select(config.FILE_SEQ, config.LEVEL, config.CHILD_ID, cells).select(
        config.FILE_SEQ, "cell.column_name", "cell.category", config.LEVEL, config.CHILD_ID
    )
    keys = [config.FILE_SEQ, "column_name", "category", config.LEVEL]
    per_child = stacked.groupBy(*keys, config.CHILD_ID).agg(F.count("*").alias("n"))
    return per_child.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("visits"),
        F.count(config.CHILD_ID).cast("bigint").alias("children"),
    )


def rejected_by_centre(cleaned: DataFrame) -> DataFrame:
    """Cleaned visits the store cannot key, per centre id and reason.

    A row with several reasons counts once under each; rows without a centre
    id form the null-centre group.  This is the feedback a centre needs to fix
    its exports.
    """
    return (
        reject_rows(cleaned, config.CENTRE_ID).select(config.CENTRE_ID, config.FILE_SEQ, F.explode("reasons").alias("reason"))
        .groupBy(config.CENTRE_ID, "reason")
        .agg(
            F.count("*").cast("bigint").alias("rows"),
            F.count_distinct(config.FILE_SEQ).cast("bigint").alias("files"),
        )
    )


def centre_level_trend(cleaned: DataFrame) -> DataFrame:
    """Per centre, file and severity level: distinct children and visits.

    Follows each centre's malnutrition load across the periods the files
    cover; children are pre-aggregated per (centre, file, level) first, so the
    hot referral centre sends one row per child through the final grouping.
    """
    keys = [config.CENTRE_ID, config.FILE_SEQ, config.LEVEL]
    per_child = cleaned.groupBy(*keys, config.CHILD_ID).agg(F.count("*").alias("n"))
    return per_child.groupBy(*keys).agg(
        F.count(config.CHILD_ID).cast("bigint").alias("children"),
        F.sum("n").cast("bigint").alias("visits"),
    )


def orphan_dimension_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null references with no parent row, per relation and key value."""
    relations = [
        (config.MEASUREMENTS, "parroquia_id", config.PARISHES, F.col("_id")),
        (config.MEASUREMENTS, "nino_id", config.CHILDREN, F.col("_id")),
        (config.MEASUREMENTS, "centro_id", config.CENTRES, F.col("_id")),
        (config.CHILDREN, "idintervalo", config.AGE_BANDS, F.col("_id")),
        (config.CHILDREN, "idnivel", config.LEVELS, F.col("_id")),
        (config.PARISHES, "canton_id", config.CANTONS, F.col("_id")),
        (config.CANTONS, "provincia_id", config.PROVINCES, F.col("_id")),
        # A centre's parish is a number; a parish code matches by its value.
        (config.CENTRES, "parroquia_id", config.PARISHES, F.col("_id").try_cast("bigint")),
    ]
    parts = []
    for child, field, parent, parent_key in relations:
        refs = (
            tables[child]
            .where(F.col(field).isNotNull())
            .groupBy(F.col(field).alias("k"))
            .agg(F.count("*").alias("rows"))
        )
        keys = tables[parent].select(parent_key.alias("k")).where(F.col("k").isNotNull()).distinct()
        parts.append(
            refs.join(keys, "k", "left_anti").select(
                F.lit(f"{child}.{field}").alias("relation"),
                F.col("k").cast("string").alias("key"),
                F.col("rows").cast("bigint").alias("rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_inputs_conformance(stored_fields: dict[str, list[str]]) -> list[tuple]:
    """Declared report fields against the stored tables' fields.

    ``stored_fields`` maps each table to its stored field names (read from
    the table schemas, not the data).  Returns (table, field, status,
    stored_field) tuples: present, renamed, absent, or ignored for stored
    fields the report neither declares nor renames.
    """
    out = []
    for table, declared in schemas.REPORT_FIELDS.items():
        have = stored_fields.get(table, [])
        used = set()
        for field in declared.fieldNames():
            source = schemas.REPORT_RENAMES.get((table, field))
            if field in have:
                out.append((table, field, "present", field))
                used.add(field)
            elif source is not None and source in have:
                out.append((table, field, "renamed", source))
                used.add(source)
            else:
                out.append((table, field, "absent", None))
        renamed_sources = {s for (t, _), s in schemas.REPORT_RENAMES.items() if t == table}
        for f in have:
            if f not in used and f not in declared.fieldNames() and f not in renamed_sources:
                out.append((table, f, "ignored", f))
    return out
