"""Columns computed by Python from a text column, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from crecer.plans.common import write_table
from crecer.session import ship_package

ROWS = 64  # values that one call converts
ROW_KEY = "_row_key"


def with_row_keys(df: DataFrame, path: str) -> DataFrame:
    """``df`` with a number of its own for each row in ``ROW_KEY``.

    It is written at ``path`` and read back, so a recomputed task finds the same numbers.
    """
    return write_table(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), path)


def add_column(df: DataFrame, source: str, target: str, kind: str, convert: Callable[[list], list], keep: list[str] | None = None) -> DataFrame:
    """``df`` with column ``target`` of SQL type ``kind``, made from ``source``.

    ``convert`` takes and returns lists of equal length.  All other columns and
    rows pass through unchanged, or only the columns in ``keep``; a column that
    is already named ``target`` is replaced.
    """
    ship_package(df.sparkSession)
    keep = [c for c in (df.columns if keep is None else keep) if c != target]
    schema = df.select(*keep).withColumn(target, F.lit(None).cast(kind)).schema
    made_type = to_arrow_schema(schema).field(target).type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                part = batch.slice(i, ROWS)
                made = pa.array(convert(part.column(source).to_pylist()), made_type)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), made], [*keep, target])

    return df.select(*dict.fromkeys([*keep, source])).mapInArrow(run, schema)
