"""Reading tables under a declared schema.

A folder of tables holds one Parquet table per name, either as a single file
``<name>.parquet`` or as a folder ``<name>``.  Reads go through
``spark.read`` so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crecer import config, schemas


def conform(df: DataFrame, schema: StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Select exactly the declared fields, cast to their declared types.

    A declared field the table lacks is null; a field the table has but the
    schema does not declare is dropped.  ``renames`` maps a declared name to
    the stored field it is read from.  Casts are ``try_cast`` so a stored value
    of the wrong shape becomes null instead of failing the scan.
    """
    renames = renames or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        source = renames.get(field.name, field.name)
        if source in present:
            cols.append(F.col(source).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def declared_view(name: str, df: DataFrame) -> DataFrame:
    """A stored snowflake table as the cohort report declares it.

    Renamed fields are read from the loader's names; a declared field with no
    source (the level symbol) is null.
    """
    renames = {
        field: source
        for (table, field), source in schemas.REPORT_RENAMES.items()
        if table == name
    }
    return conform(df, schemas.REPORT_FIELDS[name], renames)


class Tables:
    """Named Parquet tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet", typed: bool = False):
        """``typed``: the snowflake tables were written in the canonical
        schemas, so reads skip schema inference."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self.typed = typed

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def read(self, name: str) -> DataFrame:
        """The table as stored, with the schema its files carry."""
        if self.typed and name in schemas.STORED:
            return self.spark.read.schema(schemas.STORED[name]).parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def stored(self, name: str) -> DataFrame:
        """A snowflake table in the loader's canonical types."""
        return conform(self.read(name), schemas.STORED[name])

    def declared(self, name: str) -> DataFrame:
        """A snowflake table as the cohort report declares it."""
        return declared_view(name, self.read(name))

    def raw_visits(self) -> DataFrame:
        """Landed visit rows: lineage plus the 24 required columns as text."""
        return conform(self.read("visit_rows"), schemas.RAW_VISITS)

    def workbook_files(self) -> DataFrame:
        return self.read("workbook_files")

    def snowflake(self) -> dict[str, DataFrame]:
        return {name: self.stored(name) for name in config.SNOWFLAKE_TABLES}


def empty_snowflake(spark: SparkSession) -> dict[str, DataFrame]:
    """The eight stored tables with no rows."""
    return {
        name: spark.createDataFrame([], schemas.STORED[name]) for name in config.SNOWFLAKE_TABLES
    }
