"""Bucketing of ages in months into right-closed bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crecer import config


def age_band(
    c: Column | str,
    edges=None,
    labels=None,
    null_label: str | None = None,
) -> Column:
    """Label of the right-closed band holding the age.

    ``edges`` are the upper bounds of all bands but the last; values above the
    last edge get the last label.  A null age gets ``null_label``, which the
    cleaner leaves null and the cohort report sets to the last band.
    """
    edges = config.AGE_BAND_EDGES if edges is None else edges
    labels = config.AGE_BAND_LABELS if labels is None else labels
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    age = F.col(c) if isinstance(c, str) else c
    out = F.when(age <= F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        out = out.when(age <= F.lit(edge), F.lit(label))
    out = out.when(age > F.lit(edges[-1]), F.lit(labels[-1]))
    if null_label is not None:
        out = out.when(age.isNull(), F.lit(null_label))
    return out
