"""Declared schemas: the landed raw rows, the stored snowflake, the report.

The stored types are the ones the loader writes.  The report declares its own
view of the same tables (``REPORT_FIELDS``), under a few different names.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from crecer import config


def _struct(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_VISITS = _struct(
    (config.SOURCE_FILE, StringType()),
    (config.FILE_SEQ, IntegerType()),
    (config.ROW_SEQ, LongType()),
    *[(c, StringType()) for c in config.REQUIRED_COLUMNS],
)

# The snowflake as the loader stores it.
STORED = {
    config.MEASUREMENTS: _struct(
        ("_id", StringType()),
        ("nino_id", StringType()),
        ("diagnostico_id", StringType()),
        ("fecha", DateType()),
        ("parroquia_id", StringType()),
        ("centro_id", LongType()),
        ("edad_meses", DoubleType()),
        ("peso", DoubleType()),
        ("talla", DoubleType()),
        ("imc_z", DoubleType()),
    ),
    config.CHILDREN: _struct(
        ("_id", StringType()),
        ("fecha_nac", DateType()),
        ("sexo", StringType()),
        ("idnivel", StringType()),
        ("idintervalo", StringType()),
    ),
    config.CENTRES: _struct(
        ("_id", LongType()),
        ("ruc", StringType()),
        ("nombre", StringType()),
        ("simbolo_tipo", StringType()),
        ("descripcion_tipo", StringType()),
        ("parroquia_id", LongType()),
    ),
    config.PROVINCES: _struct(("_id", StringType()), ("nombre", StringType())),
    config.CANTONS: _struct(
        ("_id", StringType()), ("nombre", StringType()), ("provincia_id", StringType())
    ),
    config.PARISHES: _struct(
        ("_id", StringType()),
        ("nombre", StringType()),
        ("tipo", StringType()),
        ("canton_id", StringType()),
    ),
    config.AGE_BANDS: _struct(("_id", StringType()), ("descripcion", StringType())),
    config.LEVELS: _struct(("_id", StringType()), ("descripcion", StringType())),
}

# Key columns of each stored table.
STORED_KEYS = {
    config.MEASUREMENTS: config.MEASUREMENT_KEY,
    config.CHILDREN: ["_id"],
    config.CENTRES: ["_id"],
    config.PROVINCES: ["_id"],
    config.CANTONS: ["_id"],
    config.PARISHES: ["_id"],
    config.AGE_BANDS: ["_id"],
    config.LEVELS: ["_id"],
}

# The fields the cohort report declares per table, with their types.  The
# centre table is read with whatever fields it has.
REPORT_FIELDS = {
    config.MEASUREMENTS: _struct(
        ("_id", StringType()),
        ("fecha", DateType()),
        ("diagnostico_id", StringType()),
        ("nino_id", StringType()),
        ("centro_id", StringType()),
        ("edad_meses", IntegerType()),
        ("imc_z", DoubleType()),
        ("parroquia_id", StringType()),
        ("peso", DoubleType()),
        ("talla", DoubleType()),
    ),
    config.CHILDREN: _struct(
        ("_id", StringType()),
        ("sexo", StringType()),
        ("fecha_nacimiento", DateType()),
        ("idintervalo", StringType()),
        ("idnivel", StringType()),
    ),
    config.PROVINCES: _struct(("_id", StringType()), ("nombre", StringType())),
    config.CANTONS: _struct(
        ("_id", StringType()), ("nombre", StringType()), ("provincia_id", StringType())
    ),
    config.PARISHES: _struct(
        ("_id", StringType()), ("nombre", StringType()), ("canton_id", StringType())
    ),
    config.AGE_BANDS: _struct(("_id", StringType()), ("nombre", StringType())),
    config.LEVELS: _struct(
        ("_id", StringType()), ("simbolo", StringType()), ("descripcion", StringType())
    ),
}

# Report field <- stored field, where the loader writes another name.
REPORT_RENAMES = {
    (config.CHILDREN, "fecha_nacimiento"): "fecha_nac",
    (config.AGE_BANDS, "nombre"): "descripcion",
}
