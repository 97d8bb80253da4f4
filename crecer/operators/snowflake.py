"""Cleaned visits into the keyed snowflake: one fact and seven dimensions.

A batch is the cleaned visits the store can key.  Each table takes one row
per key from the batch (the latest in arrival order, except centres, which
take their first row within the latest file holding them) and upserts it:
the batch row replaces every stored row with that key in every field, nulls
included; stored rows the batch does not touch stay; nothing is deleted.

Upserts are set-based: ``stored LEFT ANTI JOIN batch_keys UNION batch``, one
shuffle per table instead of a database round trip per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crecer import config, schemas
from crecer.functions import digits_to_long, prefix_key, truncate_to_int
from crecer.operators.ordering import first_per_key, latest_per_key

# --- rejects -------------------------------------------------------------


def _reject_checks() -> list[tuple[str, F.Column]]:
    return [
        ("no_age_band", F.col(config.AGE_BAND).isNull()),
        ("no_centre_id", F.col(config.CENTRE_ID).isNull()),
        ("no_parish_code", F.col(config.PARISH_CODE).isNull()),
    ]


def reject_rows(cleaned: DataFrame, *extra: str) -> DataFrame:
    """Cleaned visits the store cannot key, with their reasons in fixed order
    and the ``extra`` columns."""
    checks = _reject_checks()
    any_bad = checks[0][1]
    for _, cond in checks[1:]:
        any_bad = any_bad | cond
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull()
    )
    return cleaned.where(any_bad).select(
        *config.LINEAGE, config.CHILD_ID, *extra, reasons.alias("reasons")
    )


def keyable(cleaned: DataFrame) -> DataFrame:
    """The batch: cleaned visits minus the rejects."""
    cond = None
    for _, bad in _reject_checks():
        cond = ~bad if cond is None else cond & ~bad
    return cleaned.where(cond)


# --- batch rows per table --------------------------------------------------


def centre_rows(batch: DataFrame) -> DataFrame:
    """Per centre, its first row within the latest file holding it."""
    picked = first_per_key(
        batch.where(F.col(config.CENTRE_ID).isNotNull()),
        [config.CENTRE_ID],
        [F.col(config.FILE_SEQ).desc(), F.col(config.ROW_SEQ).asc()],
    )
    return picked.select(
        F.col(config.CENTRE_ID).alias("_id"),
        F.col(config.CENTRE_TAX_ID).alias("ruc"),
        F.col("ENT_NOM").alias("nombre"),
        F.col("ENT_SIM_TIP_EST").alias("simbolo_tipo"),
        F.col("ENT_DES_TIP_EST").alias("descripcion_tipo"),
        digits_to_long(config.PARISH_CODE).alias("parroquia_id"),
    )


def child_rows(batch: DataFrame) -> DataFrame:
    """Per child id, birth date, sex, level and band of its latest visit."""
    return latest_per_key(batch, [config.CHILD_ID]).select(
        F.col(config.CHILD_ID).alias("_id"),
        F.col(config.BIRTH_DATE).alias("fecha_nac"),
        F.col(config.SEX).alias("sexo"),
        prefix_key(config.LEVEL).alias("idnivel"),
        prefix_key(config.AGE_BAND).alias("idintervalo"),
    )


def province_rows(batch: DataFrame) -> DataFrame:
    picked = latest_per_key(batch.where(F.col(config.PROVINCE_CODE).isNotNull()), [config.PROVINCE_CODE])
    return picked.select(
        F.col(config.PROVINCE_CODE).alias("_id"), F.col("ENT_DES_PROV").alias("nombre")
    )


def canton_rows(batch: DataFrame) -> DataFrame:
    picked = latest_per_key(batch.where(F.col(config.CANTON_CODE).isNotNull()), [config.CANTON_CODE])
    return picked.select(
        F.col(config.CANTON_CODE).alias("_id"),
        F.col("ENT_DES_CANT").alias("nombre"),
        F.col(config.PROVINCE_CODE).alias("provincia_id"),
    )


def parish_rows(batch: DataFrame) -> DataFrame:
    picked = latest_per_key(batch.where(F.col(config.PARISH_CODE).isNotNull()), [config.PARISH_CODE])
    return picked.select(
        F.col(config.PARISH_CODE).alias("_id"),
        F.col("ENT_DES_PARR").alias("nombre"),
        F.col("ENT_DES_TIP_PARR").alias("tipo"),
        F.col(config.CANTON_CODE).alias("canton_id"),
    )


def _label_rows(batch: DataFrame, column: str) -> DataFrame:
    labels = batch.where(F.col(column).isNotNull()).select(column).distinct()
    keyed = labels.select(prefix_key(column).alias("_id"), F.col(column).alias("descripcion"))
    # Two labels sharing a key prefix would both claim it; the greatest wins.
    return keyed.groupBy("_id").agg(F.max("descripcion").alias("descripcion"))


def age_band_rows(batch: DataFrame) -> DataFrame:
    """The age bands seen in the batch, keyed by their short key."""
    return _label_rows(batch, config.AGE_BAND)


def level_rows(batch: DataFrame) -> DataFrame:
    """The severity levels seen in the batch, keyed by their short key."""
    return _label_rows(batch, config.LEVEL)


def measurement_rows(batch: DataFrame) -> DataFrame:
    """Per (child, diagnosis code, birth date), the latest visit's measurement."""
    picked = latest_per_key(batch, [config.CHILD_ID, config.DIAGNOSIS_CODE, config.BIRTH_DATE])
    return picked.select(
        F.sha2(
            F.concat_ws(
                "\u0001",
                F.col(config.CHILD_ID),
                F.col(config.DIAGNOSIS_CODE),
                F.col(config.BIRTH_DATE).cast("string"),
            ),
            256,
        ).alias("_id"),
        F.col(config.CHILD_ID).alias("nino_id"),
        F.col(config.DIAGNOSIS_CODE).alias("diagnostico_id"),
        F.col(config.BIRTH_DATE).alias("fecha"),
        F.col(config.PARISH_CODE).alias("parroquia_id"),
        F.col(config.CENTRE_ID).alias("centro_id"),
        truncate_to_int(config.AGE).alias("edad_meses"),
        F.col(config.WEIGHT).alias("peso"),
        F.col(config.HEIGHT).alias("talla"),
        F.col(config.ZSCORE).alias("imc_z"),
    )


BATCH_ROWS = {
    config.MEASUREMENTS: measurement_rows,
    config.CHILDREN: child_rows,
    config.CENTRES: centre_rows,
    config.PROVINCES: province_rows,
    config.CANTONS: canton_rows,
    config.PARISHES: parish_rows,
    config.AGE_BANDS: age_band_rows,
    config.LEVELS: level_rows,
}

BATCH_KEYS = {
    config.MEASUREMENTS: {
        "nino_id": config.CHILD_ID,
        "diagnostico_id": config.DIAGNOSIS_CODE,
        "fecha": config.BIRTH_DATE,
    },
    config.CHILDREN: {"_id": config.CHILD_ID},
}


# --- upsert ----------------------------------------------------------------


def upsert(
    stored: DataFrame, rows: DataFrame, keys: list[str], batch_keys: DataFrame | None = None
) -> DataFrame:
    """Stored rows whose key the batch lacks, plus the batch rows.

    ``rows`` holds one row per key.  Keys compare exactly (text or value) and
    null-safely, so a batch row with a null key part replaces the stored row
    with the same null and merging a batch twice still changes nothing.
    ``batch_keys`` may name the keys of ``rows`` in a cheaper way, repeats allowed.
    """
    batch_keys = (rows if batch_keys is None else batch_keys).select(*[F.col(k).alias(f"__key_{k}") for k in keys])
    cond = None
    for k in keys:
        eq = stored[k].eqNullSafe(batch_keys[f"__key_{k}"])
        cond = eq if cond is None else cond & eq
    untouched = stored.join(batch_keys, cond, "left_anti")
    return untouched.unionByName(rows.select(*stored.columns))


def batch_tables(batch: DataFrame) -> dict[str, DataFrame]:
    """The rows that one batch writes to each of the eight tables, one per key."""
    return {
        name: build(batch).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STORED[name].fields])
        for name, build in BATCH_ROWS.items()
    }


def batch_keys(batch: DataFrame, name: str) -> DataFrame:
    """The keys that a batch writes to one of the two large tables, repeats included."""
    return batch.select(*[F.col(c).alias(k) for k, c in BATCH_KEYS[name].items()])


def merge_snowflake(stored: dict[str, DataFrame], batch: DataFrame) -> dict[str, DataFrame]:
    """All eight tables upserted with one batch."""
    merged = {}
    for name, rows in batch_tables(batch).items():
        # The keys of the two large tables need no ranking, only the rows do.
        keys = batch_keys(batch, name) if name in BATCH_KEYS else None
        merged[name] = upsert(stored[name], rows, schemas.STORED_KEYS[name], keys)
    return merged


def fact_output(measurements: DataFrame) -> DataFrame:
    """The measurement table in the loader's output columns (no record id)."""
    return measurements.select(
        "nino_id",
        "diagnostico_id",
        "fecha",
        "parroquia_id",
        F.col("centro_id").cast("bigint").alias("centro_id"),
        truncate_to_int("edad_meses").alias("edad_meses"),
        "peso",
        "talla",
        "imc_z",
    )


# --- counts and diffs --------------------------------------------------------


def upsert_counts(batch: DataFrame, stored_measurements: DataFrame, ok_files: DataFrame) -> DataFrame:
    """Per loaded file, measurements inserted and updated.

    Every batch row is one write in arrival order.  It inserts when its key is
    neither stored nor written by an earlier batch row, so a file's inserts are
    the keys whose first write it holds and that the store lacked; every other
    write updates.  Both counts come from aggregations (partial, map-side), so
    a hot key never gathers its rows in one task.
    """
    key_cols = [config.CHILD_ID, config.DIAGNOSIS_CODE, config.BIRTH_DATE]
    first = batch.groupBy(*key_cols).agg(
        F.min(config.FILE_SEQ).alias(config.FILE_SEQ)
    )
    stored_keys = stored_measurements.select(
        F.col("nino_id").alias(config.CHILD_ID),
        F.col("diagnostico_id").alias(config.DIAGNOSIS_CODE),
        F.col("fecha").alias(config.BIRTH_DATE),
    )
    inserted = (
        first.join(stored_keys, key_cols, "left_anti")
        .groupBy(config.FILE_SEQ)
        .agg(F.count("*").alias("inserted"))
    )
    writes = batch.groupBy(config.FILE_SEQ).agg(F.count("*").alias("writes"))
    files = ok_files.select(
        F.col("file_seq").alias(config.FILE_SEQ), F.col("file_name").alias(config.SOURCE_FILE)
    )
    out = files.join(writes, config.FILE_SEQ, "left").join(inserted, config.FILE_SEQ, "left")
    ins = F.coalesce(F.col("inserted"), F.lit(0))
    return out.select(
        F.col(config.FILE_SEQ).cast("int").alias(config.FILE_SEQ),
        config.SOURCE_FILE,
        ins.cast("bigint").alias("inserted"),
        (F.coalesce(F.col("writes"), F.lit(0)) - ins).cast("bigint").alias("updated"),
    )


def snapshot_diff(stored_measurements: DataFrame, new_measurements: DataFrame) -> DataFrame:
    """Each key of the new table labelled inserted, updated or unchanged.

    Values compare null-safely; the stored age is truncated first.
    """
    key = config.MEASUREMENT_KEY
    values = ["parroquia_id", "centro_id", "edad_meses", "peso", "talla", "imc_z"]
    new = fact_output(new_measurements)
    old = fact_output(stored_measurements).select(
        *key, *[F.col(v).alias(f"old_{v}") for v in values], F.lit(True).alias("_stored")
    )
    same = None
    for v in values:
        eq = F.col(v).eqNullSafe(F.col(f"old_{v}"))
        same = eq if same is None else same & eq
    per_pair = new.join(old, key, "left").select(
        *key,
        F.col("_stored").isNotNull().alias("_stored"),
        (F.col("_stored").isNotNull() & ~same).alias("_differs"),
    )
    per_key = per_pair.groupBy(*key).agg(
        F.max(F.col("_stored").cast("int")).alias("_stored"),
        F.max(F.col("_differs").cast("int")).alias("_differs"),
    )
    change = (
        F.when(F.col("_stored") == 0, "inserted")
        .when(F.col("_differs") == 1, "updated")
        .otherwise("unchanged")
    )
    return per_key.select(*key, change.alias("change"))
